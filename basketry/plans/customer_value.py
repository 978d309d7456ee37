"""Customer lifetime value: BG/NBD and Gamma-Gamma on the per-customer summary,
and the Pareto/NBD purchase model fit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.clv import bgnbd_expected, fit_bgnbd, fit_gamma_gamma, fit_pareto
from basketry.plans.orders import rfm_frame
from basketry.session import ensure_checkpoint_dir
from basketry.sources.tables import Tables

HORIZON_WEEKS = 4.0


def rfm_weeks(t: Tables) -> DataFrame:
    r = rfm_frame(t)
    return r.select(
        "user_id", "frequency", (F.col("recency") / 7.0).alias("recency"), (F.col("T") / 7.0).alias("T"), "money"
    )


def clv_frame(t: Tables, horizon: float = HORIZON_WEEKS) -> tuple[DataFrame, dict]:
    ensure_checkpoint_dir(t.spark)
    rfm = rfm_weeks(t).checkpoint()
    bg, bg_ll = fit_bgnbd(rfm)
    gg = fit_gamma_gamma(rfm)
    r, alpha, a, b = (float(v) for v in bg)
    p, q, v = (float(x) for x in gg)

    @F.pandas_udf("double")
    def expected_purchases(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.Series:
        return pd.Series(bgnbd_expected((r, alpha, a, b), horizon, x.to_numpy(), tx.to_numpy(), T.to_numpy()))

    pop = p * v / (q - 1)
    money = F.when(
        (F.col("frequency") > 0), F.lit(p) * (F.lit(v) + F.col("frequency") * F.col("money")) / (F.lit(p) * F.col("frequency") + F.lit(q) - 1)
    ).otherwise(F.lit(pop))
    out = rfm.select(
        "user_id",
        expected_purchases("frequency", "recency", "T").alias("expected_purchases"),
        money.alias("expected_money"),
    )
    params = {"r": r, "alpha": alpha, "a": a, "b": b, "bgnbd_log_likelihood": bg_ll, "p": p, "q": q, "v": v}
    return out, params


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchases in the next 4 weeks (BG/NBD) and expected basket (Gamma-Gamma) per customer."""
    out, _ = clv_frame(Tables(spark, data_dir))
    return out


def write_clv(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write per-customer values and the fitted parameters."""
    out, params = clv_frame(Tables(spark, data_dir))
    out.write.mode("overwrite").parquet(f"{out_dir}/clv")
    spark.createDataFrame([tuple(params.values())], ", ".join(f"{k} double" for k in params)).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/clv_parameters")
    return params


def pareto_nbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto/NBD parameters and the maximized log-likelihood, times in weeks."""
    params, ll = fit_pareto(rfm_weeks(Tables(spark, data_dir)))
    r, alpha, s, beta = (float(x) for x in params)
    return spark.createDataFrame([(r, alpha, s, beta, float(ll))], "r double, alpha double, s double, beta double, log_likelihood double")
