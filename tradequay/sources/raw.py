"""Raw sources and their declared schemas. Each is stored as ``<name>.<format>``, a file or a folder of files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tradequay.errors import SourceError
from tradequay.sources.folders import Folder, extract_partition_value
from tradequay.sources.intake import SourceState, traced
from tradequay.sources.json_lines import (
    parse_lines,
    select_valid_records,
    replace_leaf_types,
)


@dataclass(frozen=True)
class Source:
    """A raw table, optionally filtered to one of the logical sources that share it."""

    name: str
    schema: str
    condition: str | None = None
    file_format: str = "parquet"
    landed_by: str | None = None

    def where(self, condition: str) -> Source:
        return replace(self, condition=condition)

    def as_landed(self, date_field: str) -> Source:
        """Return a copy whose JSON reads skip the malformed lines that the landing job quarantines."""
        return replace(self, landed_by=date_field)

    @property
    def may_be_damaged(self) -> bool:
        """Whether lines are validated individually. For any other source, a malformed record fails the job."""
        return self.file_format == "json" and self.landed_by is not None

    def stored_as(self, file_format: str) -> Source:
        """Return a copy with the given file format: ``parquet``, ``orc`` or ``json`` (JSON Lines)."""
        return replace(self, file_format=file_format)

    def path(self, source_dir: str) -> str:
        return f"{source_dir}/{self.name}.{self.file_format}"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        if self.may_be_damaged:
            return self.whole_rows(
                self.judged(self._lines(spark, source_dir, self.landed_by))
            )
        return self._load(spark.read, self.path(source_dir))

    def judged(self, lines_df: DataFrame) -> DataFrame:
        """Parse each ``line`` into a ``record`` with this table's schema, or set ``reason`` if it is malformed."""
        return parse_lines(lines_df, StructType.fromDDL(self.schema))

    def whole_rows(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid records from :meth:`judged`, with the date field set to each line's partition date."""
        return self._own(
            select_valid_records(parsed_df, "ds")
            .withColumn(self.landed_by, F.col("ds"))
            .drop("ds")
        )

    def feed(self, spark: SparkSession, source_dir: str) -> SourceState:
        """Return the source state for incremental, file-based processing."""
        return SourceState.at(
            spark, self.path(source_dir), lambda: traced(self.read(spark, source_dir))
        )

    def line_feed(
        self, spark: SparkSession, source_dir: str, date_field: str
    ) -> SourceState:
        """Return the source state for unparsed JSON: each raw ``line`` and its partition date ``ds``.

        The date comes from the file's ``<date_field>=...`` folder. If the source is not partitioned that way, it is
        extracted from the line on a best-effort basis, falling back to an empty string.
        """
        return SourceState.at(
            spark,
            self.path(source_dir),
            lambda: traced(self._lines(spark, source_dir, date_field)),
        )

    def read_stream(
        self, spark: SparkSession, source_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream."""
        if self.may_be_damaged:
            return self.whole_rows(
                self.judged(self.line_stream(spark, source_dir, files_per_batch))
            )
        return self._load(*self._arrivals(spark, source_dir, files_per_batch))

    def line_stream(
        self, spark: SparkSession, source_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Stream the rows of :meth:`line_feed`. Partition folders need not exist when the stream starts."""
        reader, path_glob = self._arrivals(spark, source_dir, files_per_batch)
        lines_df = reader.text(path_glob, lineSep="\n", recursiveFileLookup=True)
        partition_date = extract_partition_value(
            F.col("_metadata.file_path"),
            f"{self.name}.{self.file_format}",
            self.landed_by,
        )
        return _with_partition_date(
            lines_df, F.coalesce(partition_date, _extract_date_field(self.landed_by))
        )

    def verify(self, spark: SparkSession, source_dir: str) -> None:
        """Raise on a missing table or column; a read with a declared schema would fill missing columns with nulls.

        The column check is skipped for JSON, which has no stored schema and treats omitted fields as null.
        """
        self._require(spark, source_dir)
        if self.file_format == "json":
            return
        try:
            stored_schema = spark.read.load(
                self.path(source_dir), self.file_format
            ).schema
        except AnalysisException as error:
            raise SourceError(f"cannot read {self.path(source_dir)}") from error
        missing_fields = set(
            _iter_leaf_paths(StructType.fromDDL(self.schema))
        ).difference(_iter_leaf_paths(stored_schema))
        if missing_fields:
            raise SourceError(
                f"{self.path(source_dir)} lacks {', '.join(sorted(missing_fields))}"
            )

    def _require(self, spark: SparkSession, source_dir: str) -> None:
        if not Folder(spark, self.path(source_dir)).exists():
            raise SourceError(f"cannot read {self.path(source_dir)}: it does not exist")

    def _arrivals(
        self, spark: SparkSession, source_dir: str, files_per_batch: int
    ) -> tuple[DataStreamReader, str]:
        self._require(spark, source_dir)
        # A file stream requires a directory unless its path is a glob; this glob matches only the table.
        path_glob = f"{source_dir}/{{{self.name}}}.{self.file_format}"
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch), path_glob

    def _lines(
        self, spark: SparkSession, source_dir: str, date_field: str
    ) -> DataFrame:
        path = self.path(source_dir)
        reader = spark.read.option("lineSep", "\n")
        if Folder(spark, path).partition_values(date_field):
            return _with_partition_date(
                reader.schema(f"value string, {date_field} string").text(path),
                F.col(date_field),
            )
        return _with_partition_date(reader.text(path), _extract_date_field(date_field))

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        declared_schema = StructType.fromDDL(self.schema)
        if self.file_format == "json":
            # Exporters quote large numbers, so read values as strings and cast them. A malformed line fails the job.
            raw_df = (
                reader.schema(replace_leaf_types(declared_schema, StringType()))
                .option("mode", "FAILFAST")
                .json(path)
            )
            df = raw_df.select(
                [F.col(field.name).cast(field.dataType) for field in declared_schema]
            )
        else:
            # Select only the declared columns, since partition discovery adds one for folders such as ``batch=7``.
            df = (
                reader.schema(self.schema)
                .format(self.file_format)
                .load(path)
                .select(declared_schema.names)
            )
        return self._own(df)

    def _own(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition) if self.condition else df


def _with_partition_date(lines_df: DataFrame, partition_date: Column) -> DataFrame:
    return lines_df.select(
        F.col("value").alias("line"), F.coalesce(partition_date, F.lit("")).alias("ds")
    )


def _extract_date_field(date_field: str) -> Column:
    regex_fallback = F.regexp_extract(
        "value", rf'"{date_field}"\s*:\s*"([0-9]{{8}})"', 1
    )
    return F.coalesce(F.get_json_object("value", f"$.{date_field}"), regex_fallback)


def _iter_leaf_paths(dtype: DataType, path: tuple[str, ...] = ()) -> Iterator[str]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaf_paths(field.dataType, (*path, field.name))
    elif isinstance(dtype, ArrayType):
        yield from _iter_leaf_paths(dtype.elementType, path)
    else:
        yield f"{'.'.join(path)} {dtype.simpleString()}"


SITE_ORDERS = Source(
    "site_orders",
    """change_id bigint, order_no string, user_id bigint, storage_no bigint, order_status bigint,
    order_type bigint, del_flag bigint, order_currency string, pay_no string, destination string,
    extend_field string, postage decimal(38,18), fee_service decimal(38,18),
    create_time timestamp_ntz, pending_time timestamp_ntz, pay_time timestamp_ntz, update_time timestamp_ntz""",
)

ORDER_LINES = Source(
    "order_lines",
    """item_no string, order_no string, goods_id string, sku_id string, goods_name string, category_id bigint,
    goods_status bigint, nums bigint, unit_price decimal(38,18), write_price decimal(38,18),
    discount_amount decimal(38,18), goods_return decimal(38,18), weight decimal(38,18), volume string,
    extend_field string, parent_no string, plugin_line_id bigint,
    links array<struct<src: bigint, bd_user_name: string, update_time: timestamp_ntz>>,
    package_nos array<string>, create_time timestamp_ntz, update_time timestamp_ntz""",
)

ORDER_OPERATIONS = Source(
    "order_operations",
    "id bigint, item_id string, op_type string, create_by string, company_id bigint, create_time timestamp_ntz",
)

DROPSHIP_ORDERS = Source(
    "dropship_orders",
    """change_id bigint, order_id bigint, user_id bigint, status bigint, order_type bigint, del_flag bigint,
    pay_no string, outer_shop_id string, outer_currency string, country string, purchase_amount decimal(18,4),
    packages array<struct<package_no: string, content: string, create_time: timestamp_ntz>>,
    create_time timestamp_ntz, pay_time timestamp_ntz, update_time timestamp_ntz""",
)

DROPSHIP_LINES = Source(
    "dropship_lines",
    """id bigint, order_id bigint, user_id bigint, item_no string, channel string, status bigint, del_flag bigint,
    goods_id string, nums bigint, refund_nums bigint, refund_stock_nums bigint, purchase_amount decimal(18,4),
    return_amount decimal(18,4), weight decimal(18,4), volume string, outer_shop_id string,
    outer_goods_id string, outer_currency string, outer_amount decimal(18,4),
    purchases array<struct<item_no: string, rate: decimal(18,4), update_time: timestamp_ntz>>,
    create_time timestamp_ntz, update_time timestamp_ntz""",
)

PARCELS = Source(
    "parcels",
    """package_no string, user_id bigint, storage_id bigint, express_no string, logistic string,
    line_name string, country string, status bigint, pay_status bigint, bag_status bigint,
    total_amount_pre decimal(18,4), total_amount_act decimal(18,4), service_fee_pre decimal(18,4),
    service_fee_act decimal(18,4), insurance decimal(18,4), difference decimal(18,4),
    success_difference decimal(18,4), coupon decimal(18,4), discount decimal(18,4), deposit decimal(18,4),
    act_deposit decimal(18,4), act_weight decimal(18,4), lengths decimal(18,4), width decimal(18,4),
    height decimal(18,4), use_volume_weight bigint,
    create_time timestamp_ntz, send_time timestamp_ntz, update_time timestamp_ntz,
    declarations array<struct<name_en: string, nums: bigint, amount: decimal(18,4)>>,
    tracks array<struct<del_flag: bigint, pick_time: bigint, delivery_time: bigint, update_time: timestamp_ntz>>,
    follow_ups array<struct<trk_no: string, pkg_no: string, ds: string>>""",
)

TRACK_POINTS = Source(
    "track_points",
    """express_no string, feed string, position string, description string, change_time string,
    create_time timestamp_ntz""",
)

PAY_RECORDS = Source(
    "pay_records",
    """id bigint, kind string, user_id bigint, transaction_id bigint, trade_no string, business_no string,
    record_type bigint, status bigint, pay_way string, currency string, amount decimal(18,4),
    trade_amount decimal(18,4), fee decimal(18,4), refund_freezes array<decimal(18,4)>,
    trade_time timestamp_ntz, notify_time timestamp_ntz, create_time timestamp_ntz, update_time timestamp_ntz""",
)

MEMBERS = Source(
    "members",
    """user_id bigint, user_name string, email string, gender bigint, status bigint, del_flag bigint,
    level_id bigint, register_country string, province string, city string, register_ip string,
    promoter_id bigint, register_time timestamp_ntz, update_time timestamp_ntz,
    signups array<struct<platform: string, create_time: timestamp_ntz>>,
    tags array<string>, managers array<string>,
    shop_auths array<struct<id: bigint, shop_type: string, shop_id: string, shop_name: string, status: bigint,
        update_time: timestamp_ntz>>,
    stores array<struct<shop_type: string, shop_id: string, shop_name: string, shop_url: string, email: string,
        status: bigint, error_code: bigint, service_code: string>>""",
)

PRODUCT_FEEDS = Source(
    "product_feeds",
    """id bigint, feed string, item_id string, item_name string, images string, price decimal(18,4),
    max_price decimal(18,4), del_flag bigint, create_time timestamp_ntz, update_time timestamp_ntz,
    shop_id string, platform string, data_source string, assemble_status bigint, category_id bigint,
    ancestors string, item_name_lang string,
    suppliers array<struct<provider_item_id: string, shop_name: string, price: decimal(18,4),
        update_time: timestamp_ntz>>,
    curations array<struct<grade: bigint, owner_name: string, update_time: timestamp_ntz>>,
    tags array<struct<label_id: bigint, create_time: timestamp_ntz, update_time: timestamp_ntz>>,
    skus array<struct<sku_id: bigint, price: decimal(18,4), inventory: bigint, del_flag: bigint,
        attr_json: string>>,
    pallets array<struct<pallet_id: bigint, biz_type: bigint, del_flag: bigint, create_time: timestamp_ntz>>,
    trend_scores array<double>, detail string,
    publishes array<struct<product_id: string, data_source: string, update_time: timestamp_ntz>>""",
)

APP_EVENTS = Source(
    "app_events",
    """event_date string, event_timestamp bigint, event_name string, user_pseudo_id string, user_id string,
    platform string, stream_id bigint, event_value_in_usd double,
    event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>,
    user_properties array<struct<key: string,
        value: struct<string_value: string, int_value: bigint, set_timestamp_micros: bigint>>>,
    user_ltv struct<revenue: double, currency: string>,
    device struct<category: string, mobile_brand_name: string, operating_system: string, language: string,
        time_zone_offset_seconds: bigint>,
    geo struct<country: string, region: string, city: string>,
    app_info struct<version: string, app_store: string>,
    traffic_source struct<source: string, medium: string>,
    ecommerce struct<transaction_id: string, purchase_revenue_in_usd: double>,
    items array<struct<item_id: string, price: double, quantity: bigint>>,
    privacy_info struct<analytics_storage: string, ads_storage: string>,
    event_dimensions struct<hostname: string>""",
)

LOOKUP_ROWS = Source(
    "ref_rows",
    """id bigint, kind string, parent_id bigint, code string, code3 string, name string, name_en string,
    aliases array<string>, status string, public_fx_rate decimal(18,6), follow_rate decimal(18,6),
    rate decimal(18,6), start_ip bigint, end_ip bigint, location string, detail string, attrs string,
    update_time timestamp_ntz""",
)

TABLES = (
    SITE_ORDERS,
    ORDER_LINES,
    ORDER_OPERATIONS,
    DROPSHIP_ORDERS,
    DROPSHIP_LINES,
    PARCELS,
    TRACK_POINTS,
    PAY_RECORDS,
    MEMBERS,
    PRODUCT_FEEDS,
    APP_EVENTS,
    LOOKUP_ROWS,
)

VALID_EVENTS = APP_EVENTS.as_landed("event_date")
OWN_PRODUCTS = PRODUCT_FEEDS.where("feed = 'internal'")
EXTERNAL_PRODUCTS = PRODUCT_FEEDS.where("feed = 'external'")
LISTINGS = PRODUCT_FEEDS.where("feed = 'listing'")


def get_lookup_source(kind: str) -> Source:
    """Return one of the small lookup sources, such as ``country``, ``category`` or ``fx_rate``."""
    return LOOKUP_ROWS.where(f"kind = '{kind}'")
