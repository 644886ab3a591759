"""Country dimension and resolution of free-text country values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.functions.choices import flag
from tradequay.functions.defaults import code_or_default, as_label
from tradequay.functions.payloads import parse_json_fields
from tradequay.functions.text import normalize_latin_name, null_if_empty
from tradequay.operators.lookups import resolve_alias
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import Snapshot, TableInput
from tradequay.sources import raw


def build_countries(seed: DataFrame) -> DataFrame:
    """Return one row per country in the seed data, with its JSON attributes flattened into columns."""
    return select_columns(
        extend(
            seed, attrs=parse_json_fields("attrs", "region", "income_group", "in_bloc")
        ),
        cntry_id="id",
        cntry_cd="code",
        alpha3_cd="code3",
        cntry_nm="name",
        cntry_nm_en="name_en",
        region="attrs.region",
        income_group="attrs.income_group",
        in_bloc=flag("attrs.in_bloc = '1'"),
        aliases="aliases",
    )


COUNTRY_DIMENSION = Snapshot(
    "country_dimension", build_countries, seed=raw.get_lookup_source("country")
)

# Read the latest snapshot, since countries rarely change and need not be published daily.
COUNTRIES = TableInput(COUNTRY_DIMENSION, newest=True)


def normalize_country_key(country_col: str) -> Column:
    """Return the lookup key for a free-text country: normalized for Latin text, otherwise only trimmed."""
    return F.coalesce(
        null_if_empty(normalize_latin_name(country_col)), F.trim(country_col)
    )


def with_destination(
    df: DataFrame, country_col: str, countries: DataFrame
) -> DataFrame:
    """Resolve a free-text country into ``rcv_cntry_cd``, ``rcv_cntry`` and ``rcv_cntry_cn``.

    ``match_rank`` gives the match type: 1 two-letter code, 2 three-letter code, 3 English name, 4 Chinese name,
    5 alias. Matching ignores case and punctuation in Latin text.
    """
    lookup_keys = [
        F.expr("array(upper(trim(cntry_cd)))"),
        F.expr("array(upper(trim(alpha3_cd)))"),
        F.array(normalize_latin_name("cntry_nm_en")),
        F.expr("array(trim(cntry_nm))"),
        F.expr("aliases"),
    ]
    return select_columns(
        resolve_alias(
            df,
            normalize_country_key(country_col),
            countries,
            lookup_keys,
            tiebreak="cntry_id",
        ),
        *df.columns,
        "match_rank",
        rcv_cntry_cd=code_or_default("cntry_cd"),
        rcv_cntry=code_or_default("cntry_nm_en"),
        rcv_cntry_cn=as_label("cntry_nm"),
    )
