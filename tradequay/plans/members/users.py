"""The user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.codes import GENDER
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import decode, flag
from tradequay.functions.defaults import number_or_zero
from tradequay.functions.lists import earliest_entry, join_sorted
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import Snapshot, TableInput, View
from tradequay.plans.lookups.countries import COUNTRIES
from tradequay.plans.members.locations import IP_GEO_CACHE
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_profiles(members: DataFrame) -> DataFrame:
    """Derive profile attributes from the member record alone. A missing sign-up platform defaults to EMAIL."""
    return select_columns(
        members,
        "user_id",
        "user_name",
        "email",
        "level_id",
        "register_country",
        "register_time",
        "update_time",
        gndr_cd=decode("gender", GENDER),
        usr_stat=flag("status = 0"),
        is_del=number_or_zero("del_flag"),
        reg_ip="register_ip",
        reg_pltf_cd=F.coalesce(earliest_entry("signups")["platform"], F.lit("EMAIL")),
        usr_tag_list=join_sorted("tags", ","),
        first_manager="get(managers, 0)",
        prov="nullif(province, '')",
        city="nullif(city, '')",
    )


def build_users(
    profiles: DataFrame, levels: DataFrame, countries: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Enrich profiles with level and country, filling each missing location field from the sign-up IP's location."""
    country_codes = select_columns(
        countries.where("cntry_cd != ''"), "cntry_cd", register_country="cntry_nm_en"
    )
    users = enrich(
        profiles, select_columns(levels, level_id="id", lvl_nm="name"), "level_id"
    )
    users = enrich(
        users,
        summarize(country_codes, "register_country", cntry_cd="min(cntry_cd)"),
        "register_country",
    )
    users = enrich(
        users,
        select_columns(addresses, "reg_ip", located="struct(cntry_cd, prov, city)"),
        "reg_ip",
    )
    return extend(
        users,
        **{
            name: f"coalesce({name}, located.{name})"
            for name in ("cntry_cd", "prov", "city")
        },
    ).drop("located")


_PROFILES = View(build_profiles, members=raw.MEMBERS)
USERS = Snapshot(
    "user_dimension",
    build_users,
    control="usr_stat",
    profiles=_PROFILES,
    levels=raw.get_lookup_source("member_level"),
    countries=COUNTRIES,
    addresses=IP_GEO_CACHE,
)
USER_PROFILES = TableInput(USERS, otherwise=_PROFILES)


def user_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per member, including soft-deleted ones, with level, first sign-up platform, tags and location."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(IP_GEO_CACHE)
    return run.publish(USERS).select(
        "user_id",
        "user_name",
        "gndr_cd",
        "usr_stat",
        "lvl_nm",
        "reg_pltf_cd",
        "usr_tag_list",
        "cntry_cd",
        "prov",
        "city",
        "register_time",
    )
