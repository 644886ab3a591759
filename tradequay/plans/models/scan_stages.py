"""Cluster scan texts into shipment stages to produce a draft status mapping.

Each text is split into clauses, with place names, numbers and mask tokens removed. Clause features come from the scans:
their relative position in the shipment, how often they are the last scan, and how often the previous step is retried.
These features are independent of carrier and language. A text's features are the inverse-variance weighted mean over
its clauses, so boilerplate that appears with any status, such as a greeting or contact line, has little weight.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.codes import PARCEL_RECEIVED
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.text import collapse_whitespace
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, extend
from tradequay.operators.skew import HotKeySplit
from tradequay.plans.jobs import FullRefreshJob
from tradequay.plans.tracking.scans import CLEAN_SCANS, create_tracking_run
from tradequay.sources.scratch import materialize, materialize_with_metrics

NUM_STAGES = 8

# The latest scans of an in-transit shipment look final, so it is downweighted to matter only where data is sparse.
UNFINISHED_JOURNEY_WEIGHT = 0.01

# Per-scan features, each in the range [0, 1].
FEATURES = {
    "progress": "try_divide(event_seq - 1, steps - 1)",
    "finality": "int(event_seq = steps)",
    "setback": "int(is_setback)",
}

# Matches a capitalized name after a preposition, a mask token, a digit, or any other punctuation mark or space.
_VARIABLE_TOKEN_PATTERN = r"(?<= at| in| near| from| to)(?: \p{Lu}\S*){1,3}|\[[A-Z]+\]|[0-9\p{Punct}\p{P}\p{Z}]"
_CLAUSE_DELIMITER_PATTERN = "[,;()!，；。（）！]"


def _extract_clauses(text: Column) -> Column:
    """Return the distinct clauses with variable tokens removed, falling back to the original text if none remain."""

    def normalize_clause(clause: Column) -> Column:
        return collapse_whitespace(
            F.lower(F.regexp_replace(clause, _VARIABLE_TOKEN_PATTERN, " "))
        )

    clauses = F.array_remove(
        F.array_distinct(
            F.transform(F.split(text, _CLAUSE_DELIMITER_PATTERN), normalize_clause)
        ),
        "",
    )
    return F.when(F.array_size(clauses) > 0, clauses).otherwise(F.array(text))


def _aggregate_text_stats(scans: DataFrame) -> DataFrame:
    """Compute each text's scan count, weighted feature sums and weighted sum of squares.

    Weights are normalized per shipment, so a placeholder waybill with a huge scan history cannot bias the result.
    """
    scan_counts = summarize(scans, "express_no", steps="count(event_time)")
    shipment_weight = (
        f"if(pkg_stat = {PARCEL_RECEIVED}, 1D, {UNFINISHED_JOURNEY_WEIGHT})"
    )
    scans = extend(
        scans, is_setback="(prev_description_masked = next_description_masked) IS TRUE"
    )
    weighted_scans = extend(
        HotKeySplit.of(scans.where("description_masked != ''"), "express_no")
        .sized()
        .matched(scan_counts)
        .rows(),
        weight=f"if(event_time IS NULL OR steps < 2, NULL, {shipment_weight} / steps)",
    )
    return summarize(
        weighted_scans,
        "description_masked",
        node_count="count(*)",
        weight="sum(weight)",
        squares=f"sum(weight * ({' + '.join(f'pow({expr}, 2)' for expr in FEATURES.values())}))",
        **{name: f"sum(weight * {expr})" for name, expr in FEATURES.items()},
    )


def _with_clause_features(texts: DataFrame) -> DataFrame:
    """Average each text's clause features, weighting each clause by its inverse variance across all texts."""
    text_clauses = extend(texts, clause=F.explode("clauses"))
    means = {name: f"sum({name}) / sum(weight)" for name in (*FEATURES, "squares")}
    variance = f"squares - ({' + '.join(f'{name} * {name}' for name in FEATURES)})"
    # Smooth the variance, which is underestimated for clauses with few observations.
    clause_weight = f"1 / ({variance} + 0.002 + 1 / sightings)"
    clauses = select_columns(
        summarize(text_clauses, "clause", sightings="sum(node_count)", **means),
        "clause",
        *FEATURES,
        trust=clause_weight,
    )
    return summarize(
        enrich(text_clauses.drop(*FEATURES), clauses, "clause"),
        "description_masked",
        node_count="max(node_count)",
        wording="max(array_join(clauses, ', '))",
        **{name: f"sum(trust * {name}) / sum(trust)" for name in FEATURES},
        weight="max(weight)",
    )


def _fit_stage_centroids(texts: DataFrame) -> list[list[float]]:
    """Fit weighted k-means and return centroids sorted by progress. Features are rounded to bound the input size."""
    points = select_columns(
        texts.where("weight > 0"),
        "weight",
        point=F.array(*(F.round(name, 2) for name in FEATURES)),
    )
    points, metrics = materialize_with_metrics(
        summarize(points, "point", weight="sum(weight)").orderBy("point"),
        "stage-points",
        points="count(*)",
    )
    if metrics["points"] < 2:
        return [[0.0] * len(FEATURES)]
    kmeans = KMeans(k=min(NUM_STAGES, metrics["points"]), weightCol="weight", seed=0)
    model = kmeans.fit(extend(points, features=array_to_vector("point")))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def build_scan_stages(scans: DataFrame) -> DataFrame:
    """Assign each text to the nearest stage centroid, or to none if its clauses never occur with a valid event time."""
    texts = materialize(
        extend(
            _aggregate_text_stats(scans),
            clauses=_extract_clauses(F.col("description_masked")),
        ),
        "scan-texts",
    )
    text_features = materialize(_with_clause_features(texts), "scan-traits")
    centroids = _fit_stage_centroids(text_features)
    distances = F.array(
        *(
            sum((F.col(name) - value) ** 2 for name, value in zip(FEATURES, centroid))
            for centroid in centroids
        )
    )
    clustered = extend(
        text_features.drop("weight"),
        stage_no=F.array_position(distances, F.array_min(distances)),
    )
    wording_counts = summarize(
        clustered, ["stage_no", "wording"], sightings="sum(node_count)"
    )
    stage_examples = summarize(
        wording_counts,
        "stage_no",
        stage_example="max(struct(sightings, wording)).wording",
    )
    return enrich(clustered, stage_examples, "stage_no")


SCAN_STAGES = FullRefreshJob(
    "scan_text_stage_clusters", build_scan_stages, scans=CLEAN_SCANS
)


def scan_text_stage_clusters(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each masked scan text with its stage, numbered from dispatch to delivery, and the stage's most common wording."""
    run = create_tracking_run(spark, source_dir, config)
    run.write(CLEAN_SCANS)
    return run.publish(SCAN_STAGES)
