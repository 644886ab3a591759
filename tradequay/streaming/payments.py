"""Streaming join that confirms a payment as soon as both it and its bill have arrived."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import as_amount
from tradequay.operators.joins import split_by_key_filter, anti_join
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.payments.facts import (
    IS_BILL,
    IS_PAYMENT,
    IS_SETTLED_BILL,
    confirm_payments,
)
from tradequay.plans.runs import Run, StandaloneRun
from tradequay.sources import raw
from tradequay.streaming.sinks import AppendTable, BucketedTable
from tradequay.streaming.streams import Stream

# Bill IDs increase over time, so a batch touches the latest one or two buckets, plus one per late-arriving record.
BILL_IDS_PER_BUCKET = 1_000_000

_BILL_COLUMNS = ["id", "business_no", "user_id", "update_time"]
_PAYMENT_COLUMNS = [
    "id",
    "transaction_id",
    "user_id",
    "trade_amount",
    "trade_time",
    "notify_time",
    "update_time",
    "create_time",
]
_CONFIRMED_SCHEMA = """pay_rcd_id bigint, txn_id bigint, business_no string, usr_id bigint, pay_amt decimal(18,4),
    pay_time timestamp_ntz"""


def _with_bucket(df: DataFrame, bill_id_column: str) -> DataFrame:
    return extend(df, bucket=f"string({bill_id_column} div {BILL_IDS_PER_BUCKET})")


def _to_bill_join_keys(bills: DataFrame) -> DataFrame:
    return select_columns(bills, transaction_id="id")


def _build_payment_confirmations(payments: DataFrame, bills: DataFrame) -> DataFrame:
    return select_columns(
        confirm_payments(payments, bills),
        pay_rcd_id="id",
        txn_id="transaction_id",
        business_no="business_no",
        usr_id="usr_id",
        pay_amt=as_amount("trade_amount"),
        pay_time="pay_time",
    )


class PaymentMatchStream(Stream):
    """Maintains tables of settled ``bills``, pending payments (``waiting``) and ``confirmed`` payments."""

    def writers(self, run: Run, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Filter and project here: predicate pushdown and column pruning do not reach the source from foreachBatch.
        columns = dict.fromkeys(["kind", *_BILL_COLUMNS, *_PAYMENT_COLUMNS])
        records = stream_df.where(
            f"({IS_SETTLED_BILL}) OR ({IS_PAYMENT} AND transaction_id IS NOT NULL)"
        )
        return {
            "match": records.select(*columns).writeStream.foreachBatch(
                partial(self.confirm_batch, run)
            )
        }

    def confirm_batch(self, run: Run, batch_df: DataFrame, batch_id: int) -> None:
        """Join new payments to all bills received so far, and new bills to pending payments.

        Only the batch's buckets are read, and only candidate matches in them are shuffled. Each bill arrives once, so
        a pending payment is confirmed once. It is removed from ``waiting`` when its bucket is next compacted.
        """
        new_bills = _with_bucket(batch_df.where(IS_BILL).select(_BILL_COLUMNS), "id")
        new_payments = _with_bucket(
            batch_df.where(IS_PAYMENT).select(_PAYMENT_COLUMNS), "transaction_id"
        )
        bill_table, pending_table = (
            BucketedTable(
                self.folder(run) / name,
                df.schema,
                "bucket",
                run.config.batches_per_compaction,
            )
            for name, df in (("bills", new_bills), ("waiting", new_payments))
        )
        buckets = (
            bill_table.buckets_of(union_by_name(new_bills, new_payments))
            if batch_id
            else []
        )
        stored_bills = bill_table.read(buckets, batch_id)
        pending_payments = pending_table.read(buckets, batch_id)

        def get_candidate_bills(payments: DataFrame) -> DataFrame:
            return union_by_name(
                new_bills,
                split_by_key_filter(
                    stored_bills, select_columns(payments, id="transaction_id"), "id"
                )[0],
            )

        def get_unmatched_payments(payments: DataFrame) -> DataFrame:
            return anti_join(
                payments,
                _to_bill_join_keys(get_candidate_bills(payments)),
                "transaction_id",
            )

        candidate_payments, _ = split_by_key_filter(
            pending_payments, _to_bill_join_keys(new_bills), "transaction_id"
        )
        confirmed = union_by_name(
            _build_payment_confirmations(
                new_payments, get_candidate_bills(new_payments)
            ),
            _build_payment_confirmations(candidate_payments, new_bills),
        )
        self._confirmed(run).append(confirmed, batch_id)
        pending_table.append(
            get_unmatched_payments(new_payments),
            batch_id,
            buckets,
            still_needed=get_unmatched_payments,
        )
        bill_table.append(new_bills, batch_id, buckets)

    def read(self, run: Run) -> DataFrame:
        return self._confirmed(run).read()

    def _confirmed(self, run: Run) -> AppendTable:
        return AppendTable(
            self.folder(run) / "confirmed",
            _CONFIRMED_SCHEMA,
            run.config.batches_per_compaction,
        )


CONFIRMED_PAYMENTS = PaymentMatchStream("stream_payment_bill_match", raw.PAY_RECORDS)


def stream_payment_bill_match(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each payment with a settled bill exactly once, regardless of which arrived first."""
    return CONFIRMED_PAYMENTS.process(StandaloneRun(spark, source_dir, config))
