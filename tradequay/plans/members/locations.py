"""Offline IP geolocation, using an IP range table and country and province lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import case_when
from tradequay.functions.defaults import as_label
from tradequay.functions.network import ipv4_to_long, is_private_ip
from tradequay.functions.text import contains_any, is_blank, null_if_empty
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich, add_exists_flag
from tradequay.operators.lookups import lookup_contained_name, resolve_cache_misses
from tradequay.operators.ranges import range_lookup
from tradequay.operators.ranking import global_top_k
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.jobs import AppendOnlyJob, Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.exchange import export_csv, read_keys, write_keys
from tradequay.sources.scratch import materialize

# Location values of reserved IP ranges, which have no geographic location.
RESERVED_LOCATIONS = ("IANA", "保留地址", "本机地址")
LOCATION_COLUMNS = ("cntry_cd", "prov", "city")
TOP_COUNTRIES_LIMIT = 15


def build_range_places(
    ranges: DataFrame, countries: DataFrame, provinces: DataFrame, config: RunConfig
) -> DataFrame:
    """Parse undelimited location text by its longest matching province name, falling back to the longest country name.

    The remaining text is the next administrative level down. A range's ``detail`` can supply the city unless it names
    a network provider. If a country has known provinces but none matches, the province and city are left unknown.
    """
    gazetteer = union_by_name(
        select_columns(
            provinces,
            "code",
            place_id="id",
            name=F.explode("aliases"),
            province="name",
            is_province="true",
        ),
        select_columns(
            add_exists_flag(countries, provinces, "code", "has_provinces"),
            "code",
            "name",
            "has_provinces",
            place_id="id",
            is_province="false",
        ),
    )
    location = F.trim("location")
    df = select_columns(
        ranges,
        range_id="id",
        location=F.when(~location.isin(*RESERVED_LOCATIONS), location),
        detail=null_if_empty("trim(detail)"),
    )
    precedence = F.desc("is_province"), F.length("name").desc(), "place_id", "name"
    df = lookup_contained_name(df, "location", gazetteer, *precedence)
    is_foreign_provider = ~F.col("is_province") & contains_any(
        "detail", config.foreign_provider_keywords
    )
    is_provider = contains_any("detail", config.provider_keywords) | is_foreign_provider
    df = extend(
        df,
        rest=null_if_empty("trim(replace(location, name))"),
        town=F.when(~is_provider, F.col("detail")),
    )
    return select_columns(
        df,
        "range_id",
        cntry_cd=as_label(null_if_empty("code")),
        prov=as_label(
            "CASE WHEN is_province THEN nullif(province, '') WHEN NOT has_provinces THEN rest END"
        ),
        city=as_label(
            "CASE WHEN is_province THEN nvl(rest, town) WHEN NOT has_provinces THEN nvl(town, rest) END"
        ),
    )


IP_RANGES = raw.get_lookup_source("ip_range")
IP_RANGE_LOCATIONS = Snapshot(
    "place_text_resolution",
    build_range_places,
    ranges=IP_RANGES,
    countries=raw.get_lookup_source("country"),
    provinces=raw.get_lookup_source("province"),
)


def place_text_resolution(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the country, province and city of each IP range."""
    return StandaloneRun(spark, source_dir, config).table(IP_RANGE_LOCATIONS)


def with_ip_range(df: DataFrame, ip_col: str, ranges: DataFrame) -> DataFrame:
    """Add each IP address's ``ip_class``, ``ip_num`` (public IPv4 only) and matching ``range_id``."""
    trimmed_ip = F.trim(ip_col)
    ips = extend(
        df,
        ip_class=case_when(
            {"MISSING": is_blank(trimmed_ip), "PRIVATE": is_private_ip(trimmed_ip)}
        ),
    )
    ips = extend(ips, ip_num=F.when(F.isnull("ip_class"), ipv4_to_long(trimmed_ip)))
    ips = range_lookup(
        ips, "ip_num", select_columns(ranges, "start_ip", "end_ip", range_id="id")
    )
    lookup_status = case_when(
        {"OTHER": "ip_num IS NULL", "UNCOVERED": "range_id IS NULL"}, "FOUND"
    )
    return extend(ips, ip_class=F.coalesce("ip_class", lookup_status)).drop(
        "start_ip", "end_ip"
    )


def with_ip_location(
    df: DataFrame, ip_col: str, ranges: DataFrame, places: DataFrame
) -> DataFrame:
    """Apply :func:`with_ip_range` and add the range's location, defaulting to 未知 (unknown) if no range matches."""
    geolocated = enrich(with_ip_range(df, ip_col, ranges), places, "range_id")
    return extend(geolocated, **{name: as_label(name) for name in LOCATION_COLUMNS})


def build_member_ranges(members: DataFrame, ranges: DataFrame) -> DataFrame:
    return with_ip_range(members, "register_ip", ranges).select(
        "user_id", "ip_class", "ip_num", "range_id"
    )


MEMBER_IP_RANGES = Snapshot(
    "ip_range_lookup", build_member_ranges, members=raw.MEMBERS, ranges=IP_RANGES
)


def ip_range_lookup(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify each member's sign-up IP as MISSING, PRIVATE, OTHER, UNCOVERED or FOUND, and look up its range."""
    return StandaloneRun(spark, source_dir, config).table(MEMBER_IP_RANGES)


def build_new_addresses(
    members: DataFrame,
    ranges: DataFrame,
    places: DataFrame,
    cache: DataFrame | None = None,
) -> DataFrame:
    """Geolocate sign-up IPs missing from the cache. Failed lookups are cached too, so they are not retried."""
    geolocated = resolve_cache_misses(
        select_columns(members, reg_ip="register_ip"),
        "reg_ip",
        cache,
        lambda misses: with_ip_location(misses, "reg_ip", ranges, places),
    )
    return geolocated.select("reg_ip", *LOCATION_COLUMNS)


IP_GEO_CACHE = AppendOnlyJob(
    "ip_geo_cache",
    build_new_addresses,
    members=raw.MEMBERS,
    ranges=IP_RANGES,
    places=IP_RANGE_LOCATIONS,
)


def build_top_signup_countries(
    members: DataFrame, ranges: DataFrame, places: DataFrame
) -> DataFrame:
    signup_ips = select_columns(members, address="trim(register_ip)").where(
        "address != ''"
    )
    geolocated = with_ip_location(
        summarize(signup_ips, "address", member_cnt="count(*)"),
        "address",
        ranges,
        places,
    )
    country_counts = summarize(
        geolocated, "cntry_cd", ip_cnt="count(*)", member_cnt="sum(member_cnt)"
    )
    ranked = global_top_k(
        country_counts, TOP_COUNTRIES_LIMIT, F.desc("ip_cnt"), "cntry_cd"
    )
    return ranked.select("cntry_cd", "place", "ip_cnt", "member_cnt")


TOP_SIGNUP_COUNTRIES = Snapshot(
    "top_signup_countries",
    build_top_signup_countries,
    members=raw.MEMBERS,
    ranges=IP_RANGES,
    places=IP_RANGE_LOCATIONS,
)


def top_signup_countries(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top 15 countries by number of distinct sign-up IPs."""
    return StandaloneRun(spark, source_dir, config).table(TOP_SIGNUP_COUNTRIES)


def export_locations(
    spark: SparkSession,
    source_dir: str,
    keys_path: str,
    output_dir: str,
    config: RunConfig = DEFAULT_CONFIG,
) -> None:
    """Geolocate the IP addresses listed in text files and export them for an external backfill.

    Writes quoted CSV to ``locations`` under ``output_dir``, and keys that cannot be parsed as IPv4 to ``failed``.
    """
    run = StandaloneRun(spark, source_dir, config)
    keys = read_keys(spark, keys_path, "register_ip").distinct()
    geolocated = materialize(
        with_ip_location(
            keys, "register_ip", run.table(IP_RANGES), run.table(IP_RANGE_LOCATIONS)
        ),
        "located",
    )
    export_csv(
        geolocated.select("register_ip", *LOCATION_COLUMNS), f"{output_dir}/locations"
    )
    write_keys(
        geolocated.where("ip_class = 'OTHER'").select("register_ip"),
        f"{output_dir}/failed",
    )
