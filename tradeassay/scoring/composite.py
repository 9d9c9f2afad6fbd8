"""Combine the six scores into a composite score and risk tier for every transaction."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import (
    sum_columns,
    count_non_null,
    mean_non_null,
    round_score,
)
from tradeassay.functions.risk import risk_tier
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import run_concurrently, materialize
from tradeassay.policy import COMPOSITE, SCORE_WEIGHTS, SCORES
from tradeassay.schemas import SCORED_LEDGER
from tradeassay.scoring.countries import compute_geopolitical_scores
from tradeassay.scoring.outliers import OutlierModel, with_outlier_score
from tradeassay.scoring.pricing import with_price_score
from tradeassay.scoring.screening import with_sanctions_score
from tradeassay.scoring.vendors import DEFAULT_BENFORD_SCORE, compute_vendor_scores
from tradeassay.sinks.store import Store
from tradeassay.sources.enrichment import Enrichment

UNSEEN_VENDOR_SCORES = {
    "smurfing_risk_score": 0.0,
    "benfords_law_risk_score": DEFAULT_BENFORD_SCORE,
}


@dataclass(frozen=True)
class Baselines:
    """Vendor scores, country scores and the outlier model fitted on a ledger."""

    vendors: Lookup
    countries: Lookup
    outliers: OutlierModel | None

    @classmethod
    def fit(cls, ledger_df: DataFrame, enrichment: Enrichment) -> Baselines:
        """Fit baselines on the ledger. Each of the three passes reads only the columns it needs."""
        return cls(
            *run_concurrently(
                ledger_df.sparkSession,
                lambda: Lookup(compute_vendor_scores(ledger_df), ["vendor_id"]),
                lambda: _build_country_score_lookup(ledger_df, enrichment),
                lambda: OutlierModel.fit(ledger_df),
            )
        )

    def save(self, store: Store) -> None:
        """Save the baselines. The outlier model is written last as the completion marker."""
        store.replace_tables(
            {
                "baseline_vendors": lambda: self.vendors.table,
                "baseline_countries": lambda: self.countries.table,
            }
        )
        model_json = F.lit(json.dumps(asdict(self.outliers))).alias("model")
        store.table("baseline_outliers").replace(
            store.spark.range(0, 1, 1, 1).select(model_json)
        )

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Return whether ``store`` contains complete baselines."""
        return store.table("baseline_outliers").exists()

    @classmethod
    def load(cls, store: Store) -> Baselines:
        """Load the baselines saved in ``store``."""
        return cls(
            Lookup(store.table("baseline_vendors").read(), ["vendor_id"]),
            Lookup(store.table("baseline_countries").read(), ["vendor_country"]),
            OutlierModel(
                **json.loads(store.table("baseline_outliers").read().first().model)
            ),
        )

    def score(
        self, screened_df: DataFrame, spread_by: str = "transaction_id"
    ) -> DataFrame:
        """Add the other five scores, the composite and the tier to sanctions-screened rows.

        The composite is null if any score is null, since a partial sum would understate risk.
        """
        df = with_price_score(self.countries.attach(screened_df, spread_by=spread_by))
        if self.outliers:
            df = self.outliers.score(df)
        else:
            df = df.withColumn("mahalanobis_risk_score", F.lit(None).cast("double"))
        # The vendor join may shuffle. Run it last so reports shuffle only scores, not their inputs.
        df = self.vendors.attach(df, spread_by=spread_by).fillna(UNSEEN_VENDOR_SCORES)
        weighted_sum = sum_columns(
            weight * F.col(name) for name, weight in SCORE_WEIGHTS.items()
        )
        scored_df = df.withColumn(COMPOSITE, round_score(weighted_sum))
        return scored_df.withColumn("risk_tier", risk_tier())


@dataclass(frozen=True)
class ScoringResult:
    """A ledger's ``rows`` scored against its own baselines, with row count and outlier model."""

    rows: DataFrame
    n_rows: int
    outliers: OutlierModel | None

    @classmethod
    def of(
        cls, ledger_df: DataFrame, enrichment: Enrichment, with_outliers: bool = True
    ) -> ScoringResult:
        """Score a ledger, reusing one country aggregate for screening, trade totals and row count.

        Callers with their own outlier model can pass ``with_outliers=False``, which leaves the
        outlier score and the composite null.
        """
        spark = ledger_df.sparkSession

        def run_country_tasks() -> list:
            agg_exprs = F.sum("total_value_usd").alias("total_value_usd"), F.count(
                "*"
            ).alias("n_txns")
            totals_df = materialize(ledger_df.groupBy("vendor_country").agg(*agg_exprs))
            return run_concurrently(
                spark,
                lambda: with_sanctions_score(
                    ledger_df, enrichment.tokens, countries=totals_df
                ),
                lambda: _build_country_score_lookup(totals_df, enrichment),
                lambda: totals_df.agg(F.sum("n_txns")).first()[0] or 0,
            )

        (screened_df, country_lookup, n_rows), vendor_lookup, outlier_model = (
            run_concurrently(
                spark,
                run_country_tasks,
                lambda: Lookup(compute_vendor_scores(ledger_df), ["vendor_id"]),
                lambda: OutlierModel.fit(ledger_df) if with_outliers else None,
            )
        )
        return cls(
            Baselines(vendor_lookup, country_lookup, outlier_model).score(screened_df),
            n_rows,
            outlier_model,
        )


def with_all_scores(ledger_df: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Score a ledger against its own baselines, keeping ``distance`` and ``is_outlier``."""
    return ScoringResult.of(ledger_df, enrichment).rows


def scored_ledger(ledger_df: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Return the twelve transaction columns, the six scores, the composite and the tier."""
    return with_all_scores(ledger_df, enrichment).select(*SCORED_LEDGER.names)


def complete_scores(df: DataFrame) -> DataFrame:
    """Add a composite and a tier to a raw or partially scored ledger using the available scores.

    The outlier score needs no external data and is added if missing. The composite is the
    unweighted mean of a row's ``n_scores`` non-null scores. An existing composite or tier is kept.
    """
    if "mahalanobis_risk_score" not in df.columns:
        df = with_outlier_score(df).select(*df.columns, "mahalanobis_risk_score")
    score_cols = [name for name in SCORES if name in df.columns]
    df = df.withColumn("n_scores", count_non_null(score_cols))
    if COMPOSITE not in df.columns:
        df = df.withColumn(COMPOSITE, round_score(mean_non_null(score_cols)))
    if "risk_tier" not in df.columns:
        df = df.withColumn("risk_tier", risk_tier())
    return df


def _build_country_score_lookup(
    amounts_df: DataFrame, enrichment: Enrichment
) -> Lookup:
    scores_df = compute_geopolitical_scores(
        amounts_df, enrichment.countries, enrichment.indicators, enrichment.trade_flows
    )
    lookup_df = scores_df.selectExpr(
        "country AS vendor_country", "geopolitical_risk_score"
    )
    return Lookup.staged(lookup_df, ["vendor_country"])
