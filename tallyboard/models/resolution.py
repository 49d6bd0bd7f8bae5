"""Predict the probability that a customer reports a case as solved.

All features are computed as of the survey answer's timestamp. This point-in-time correctness keeps future data
from leaking into training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, log1p, struct, when

from tallyboard.analytics.cases import CASE_ID_COLUMN, filter_valid_closures
from tallyboard.analytics.mails import filter_case_mails
from tallyboard.analytics.satisfaction import get_evaluation_scores
from tallyboard.functions.dates import timestamp_ntz_literal
from tallyboard.functions.numbers import or_zero
from tallyboard.functions.text import normalize_key
from tallyboard.operators.literals import literal_table
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.operators.running import aggregate_as_of
from tallyboard.operators.skew import balanced_join
from tallyboard.plans.config import AUTOMATIC_LOGIN, CASE_STATUSES, PLACEHOLDER_CASE
from tallyboard.plans.facts import MAIL, PHONE, survey_channel
from tallyboard.scratch import materialize
from tallyboard.session import run_concurrently

FEATURES = (
    "by_phone",
    "by_mail",
    "has_mails",
    "mail_effort",
    "handoffs",
    "closed_for_good",
    "awaiting_customer",
    "reopened",
    "agent_marks",
    "agent_record",
)
REGULARIZATION = 1e-3

# Prior means and pseudo-counts for smoothing each agent's averages.
TYPICAL_MARK, MARK_PRIOR = 75.0, 3
TYPICAL_RESOLUTION, RESOLUTION_PRIOR = 0.7, 20


def _case_events(
    answers: DataFrame, mails: DataFrame, closures: DataFrame
) -> DataFrame:
    """Return mail and closure events for cases with a survey answer, which are a small fraction of all cases."""
    agent_mails = filter_case_mails(mails).filter(col("login") != AUTOMATIC_LOGIN)
    valid_closures = filter_valid_closures(closures).withColumn(
        "status", normalize_key("statut")
    )
    events = union_by_name(
        [
            agent_mails.select(
                CASE_ID_COLUMN,
                col("date_message").alias("at"),
                lit(1).alias("mail"),
                "login",
            ),
            valid_closures.select(
                CASE_ID_COLUMN,
                col("date_fermeture").alias("at"),
                lit(1).alias("closing"),
                "status",
            ),
        ]
    )
    surveyed_cases = (
        answers.filter(col(CASE_ID_COLUMN) != PLACEHOLDER_CASE)
        .select(CASE_ID_COLUMN)
        .distinct()
    )
    return materialize(balanced_join(events, surveyed_cases, [CASE_ID_COLUMN]))


def _with_case_history(answers: DataFrame, events: DataFrame) -> DataFrame:
    first_mails = (
        filter_not_null(events, "mail")
        .groupBy(CASE_ID_COLUMN, "login")
        .agg(F.min("at").alias("at"))
    )
    return aggregate_as_of(
        answers,
        union_by_name([events, first_mails.withColumn("author", lit(1))]),
        [CASE_ID_COLUMN],
        "at",
        sums={
            "mails": col("mail"),
            "authors": col("author"),
            "closings": col("closing"),
        },
        maxima={
            "last_closing": when(col("closing").isNotNull(), struct("at", "status"))
        },
    )


def _with_agent_history(
    answers: DataFrame, training_answers: DataFrame, evaluations: DataFrame
) -> DataFrame:
    events = union_by_name(
        [
            get_evaluation_scores(evaluations).withColumnRenamed("evaluated_at", "at"),
            training_answers.select("login", "at", "solved"),
        ]
    )
    score, solved = col("mark"), col("solved")
    sums = {
        "marks": score.between(0, 100).cast("int"),
        "mark_surplus": when(score.between(0, 100), score - TYPICAL_MARK),
        "verdicts": solved.isNotNull().cast("int"),
        "solved_surplus": solved - TYPICAL_RESOLUTION,
    }
    return aggregate_as_of(answers, events, ["login"], "at", sums=sums)


def _features() -> dict[str, Column]:
    status = col("last_closing.status")
    return {
        "by_phone": col("channel") == PHONE,
        "by_mail": col("channel") == MAIL,
        "has_mails": col("mails") > 0,
        "mail_effort": log1p("mails"),
        "handoffs": log(greatest("authors", lit(1))),
        "closed_for_good": status == CASE_STATUSES["fermee"].lower(),
        "awaiting_customer": status == CASE_STATUSES["fear"].lower(),
        "reopened": col("closings") > 1,
        "agent_marks": col("mark_surplus") / (col("marks") + MARK_PRIOR),
        "agent_record": col("solved_surplus") / (col("verdicts") + RESOLUTION_PRIOR),
    }


def build_answer_features(
    surveys: DataFrame,
    mails: DataFrame,
    closures: DataFrame,
    evaluations: DataFrame,
    training_end: dt.date,
) -> DataFrame:
    """Build features for each dated yes/no survey answer, flagging those before ``training_end`` as ``known``.

    Only ``known`` answers contribute to an agent's historical resolution rate.
    """
    answers = (
        filter_not_null(surveys, "date_enquete")
        .filter(col("q1_resolution").isin(0.0, 1.0))
        .select(
            *FILE_ORDER,
            CASE_ID_COLUMN,
            col("date_enquete").alias("at"),
            normalize_key("owner_lastname").alias("login"),
            survey_channel().alias("channel"),
            col("q1_resolution").cast("int").alias("solved"),
            (col("date_enquete") < timestamp_ntz_literal(training_end)).alias("known"),
        )
    )
    answers_with_agent_history, events = run_concurrently(
        surveys.sparkSession,
        lambda: _with_agent_history(answers, answers.filter("known"), evaluations),
        lambda: _case_events(answers, mails, closures),
    )
    enriched_answers = _with_case_history(answers_with_agent_history, events)
    features = _features()
    return enriched_answers.select(
        *FILE_ORDER,
        "solved",
        "known",
        *(or_zero(features[name].cast("double")).alias(name) for name in FEATURES),
    )


def train_resolution_model(training_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on :data:`FEATURES` and save it for :func:`predict_resolution`.

    One all-zero example per class is added to keep the fit well defined on small or single-class training sets.
    """
    labels_df = literal_table(training_df.sparkSession, [(0,), (1,)], "solved int")
    synthetic_df = labels_df.withColumns(dict.fromkeys(FEATURES, lit(0.0)))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="solved", regParam=REGULARIZATION, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        training_df.select(*synthetic_df.columns).unionByName(synthetic_df)
    )
    model.write().overwrite().save(model_path)


def predict_resolution(features: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and predict the ``probability`` of "solved" for each row of :func:`build_answer_features`."""
    p_solved = vector_to_array(col("probability"))[1]
    return (
        PipelineModel.load(model_path)
        .transform(features)
        .select(*FILE_ORDER, "solved", p_solved.alias("probability"))
    )
