"""Budget recommendation classifier and campaign segmentation by lost impression share."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from headroom.analysis.pooled import campaign_results, compute_budget_utilization
from headroom.cluster import materialize
from headroom.config import RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.plans.keys import BUDGET
from headroom.plans.metrics import BUDGET_LIMITED_THRESHOLD, get_lost_impression_shares
from headroom.plans.recommendations import (
    extract_campaign_reference,
    filter_by_type,
    with_campaign_id,
)
from headroom.sources.tables import InputFolder, Inputs, read_table

NUM_SEGMENTS = 4
# Campaigns whose id is divisible by this form the holdout set: scored but not used for training.
HOLDOUT_MODULUS = 5

PROFILE_COLUMNS = ["budget_lost", "rank_lost", "limited_fraction"]
_FEATURES = {
    **{name: f"coalesce({name}, 0)" for name in PROFILE_COLUMNS},
    "any_budget_loss": "sqrt(coalesce(budget_lost, 0))",
    "has_shares": "if(budget_lost IS NULL, 0D, 1D)",
    "has_budget_use": "if(budget_use IS NULL, 0D, 1D)",
    "use": "least(greatest(budget_use, 0), 2)",
    "reach": "log1p(greatest(impressions, 0))",
}


def build_loss_profiles(metrics: DataFrame) -> DataFrame:
    """Return each campaign's mean lost impression shares and fraction of budget-limited days.

    Only rows with both shares between 0 and 1 are used.
    """
    is_valid = " AND ".join(
        f"{cause}_lost_share BETWEEN 0 AND 1" for cause in ("budget", "rank")
    )
    measures = {
        "budget_lost": "budget_lost_share",
        "rank_lost": "rank_lost_share",
        "limited_fraction": f"if(budget_lost_share >= {literal(BUDGET_LIMITED_THRESHOLD)}, 1D, 0D)",
    }
    # Filter inside the aggregates so each share is parsed only once.
    means = {
        name: f"avg({expr}) FILTER (WHERE {is_valid})"
        for name, expr in measures.items()
    }
    return aggregate_by(
        get_lost_impression_shares(metrics), ["campaign_id"], **means
    ).dropna()


def cluster_profiles(profiles: DataFrame, seed: int = 7) -> DataFrame:
    """Add each profile's k-means `segment`, numbered by ascending share lost to budget."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return project(profiles, "*", segment="0")
    points = VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="features").transform(
        profiles
    )
    model = KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=100, tol=1e-4).fit(points)
    centers = [tuple(center) for center in model.clusterCenters()]
    ranks = ", ".join(str(sorted(centers).index(center)) for center in centers)
    predictions = model.transform(points)
    return project(
        predictions, *profiles.columns, segment=f"array({ranks})[prediction]"
    )


def build_budget_limit_features(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Build budget-limit features per campaign id from recent data, excluding recommendations.

    Utilisation of a shared budget is computed across all of its campaigns.
    """
    campaigns = materialize(campaign_results(inputs, config))
    utilization = aggregate_by(
        lookup_join(
            campaigns, compute_budget_utilization(campaigns, inputs["budgets"]), BUDGET
        ),
        ["campaign_id"],
        budget_use="max(use)",
        impressions="sum(impressions)",
    )
    metrics = inputs["campaign_metrics"].filter(config.recent.covers("segments_date"))
    raw_features = utilization.join(build_loss_profiles(metrics), "campaign_id", "left")
    return project(raw_features, "campaign_id", **_FEATURES)


def predict_recommendation_scores(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Predict the probability of a budget recommendation per campaign id by logistic regression.

    A high score without a recommendation indicates a budget-limited campaign not yet flagged.
    If all training examples have the same label, the score is their smoothed positive rate.
    """
    recent_recs = inputs["recommendations"].filter(config.recent.covers("ingest_date"))
    budget_recs = with_campaign_id(
        extract_campaign_reference(filter_by_type(recent_recs, "CAMPAIGN_BUDGET"))
    )
    positive_labels = project(budget_recs, "campaign_id", advised="true").distinct()
    campaigns = materialize(
        project(
            build_budget_limit_features(inputs, config).join(
                positive_labels, "campaign_id", "left"
            ),
            "*",
            has_advice="advised IS TRUE",
            held_out=f"campaign_id % {HOLDOUT_MODULUS} = 0",
            label="CAST(has_advice AS DOUBLE)",
        )
    )
    output_columns = ["campaign_id", "has_advice", "held_out"]
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(campaigns)
    training = examples.filter("NOT held_out")

    count, positives = training.selectExpr("count(*)", "count_if(has_advice)").first()
    if positives in (0, count):
        return project(
            campaigns, *output_columns, score=literal((positives + 1) / (count + 2))
        )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training)
    predictions = model.transform(examples)
    return predictions.select(
        *output_columns, vector_to_array("probability")[1].alias("score")
    )


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search campaigns into four segments by size and frequency of impression loss."""
    return cluster_profiles(
        build_loss_profiles(read_table(spark, data_dir, "campaign_metrics"))
    )


@defaults_to_today
def budget_limit_classifier(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Score each campaign's probability of a budget recommendation, to find those missing one."""
    return predict_recommendation_scores(InputFolder(spark, data_dir), config)
