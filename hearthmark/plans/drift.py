"""Drift detection: compare the houses the model scores with its training data."""

import time

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import (
    CONTRACT_FIELDS,
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    FEATURES,
    HOUSE_ID,
    NUMERIC_FEATURES,
    PRICE,
    SERVED_PRICE,
    TEXT_FEATURES,
)
from hearthmark.functions.hashing import SEED
from hearthmark.functions.scalars import time_bucket_start
from hearthmark.functions.sql import (
    comma_join,
    with_columns,
    exprs,
    case_when,
    text_array,
)
from hearthmark.operators.drift import (
    ALPHA,
    DRIFTED,
    PSI_SEVERITY,
    MIN_LIVE_ROWS,
    STABLE,
    TOO_FEW_ROWS,
    Baseline,
)
from hearthmark.operators.features import null_to_token
from hearthmark.operators.gauges import (
    DRIFT_PSI,
    DRIFT_SAMPLE_SIZE,
    LAST_DRIFT_RUN,
    SHIFTED_FEATURES,
)
from hearthmark.operators.reshape import add_missing_features
from hearthmark.operators.skew import join_lookup, top_k
from hearthmark.operators.splits import sample
from hearthmark.session import materialize, output_folder, run_concurrently
from hearthmark.sources.log import (
    IS_PRODUCTION,
    PREDICTION,
    select_event_lines,
    parse_lines,
    predictions,
)
from hearthmark.sources.outputs import FileExport, AppendLog, Snapshot
from hearthmark.sources.tables import read_houses, read_table

WINDOW = 200
WIDE_WINDOW = 500
TOP_FEATURES = 10

# Monitor the served price alongside the inputs: it shifts when they do and needs no ground-truth sale price.
WATCHED = (*CONTRACT_FIELDS, SERVED_PRICE)

_VERDICT = (
    "feature",
    "statistic",
    "p_value",
    "psi",
    "magnitude",
    "significant",
    "shifted",
)


def _to_serving_format(houses: DataFrame) -> DataFrame:
    """Convert houses to the serving format. Clients send 'None' for null, which would otherwise always flag drift."""
    return null_to_token(houses).selectExpr(
        HOUSE_ID, *CONTRACT_FIELDS, f"{PRICE} AS {SERVED_PRICE}"
    )


def build_serving_baseline(houses: DataFrame) -> Baseline:
    """Build a drift baseline from the training houses, in the format of the prediction log."""
    return Baseline(
        _to_serving_format(houses), (*CONTRACT_NUMERIC, SERVED_PRICE), CONTRACT_TEXT
    )


def get_latest_predictions(
    log: DataFrame,
    columns: tuple[str, ...],
    window: int | None = None,
    *,
    all_clients: bool = False,
) -> DataFrame:
    """Return each service's latest ``window`` predictions by arrival time, with ``recency`` 1 for the newest.

    A ``window`` of None or 0 defaults to 200. The first pass shuffles only the service and sort keys to find the
    start of each service's window. The second fully parses and shuffles only the lines within that window.
    """
    if window is not None and window < 0:
        raise ValueError(f"the window cannot be {window}")
    client_filter = "true" if all_clients else IS_PRODUCTION
    order_by = ["received_at DESC", "log_id DESC"]
    arrivals = select_event_lines(
        log, [PREDICTION], ["service", "received_at"], client_filter, uses=["klien"]
    )
    latest = top_k(
        arrivals, ["service"], order_by, window or WINDOW, "recency", drop_copies=True
    )
    # Wrap the service in a struct to make the join null-safe.
    join_key = "struct(service) AS _owner"
    sort_key = "struct(received_at, log_id)"
    window_starts = latest.groupBy(*exprs(join_key)).agg(
        *exprs(f"min({sort_key}) AS _opening")
    )
    in_window = join_lookup(
        log.selectExpr("*", join_key), window_starts, ["_owner"]
    ).where(f"{sort_key} >= _opening")
    parsed = predictions(
        in_window.select(log.columns),
        ["service", "received_at", *columns],
        all_clients=all_clients,
    )
    return parsed.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY service ORDER BY {comma_join(order_by)}) AS recency",
    )


def analyse_service_drift(
    log: DataFrame,
    houses: DataFrame,
    window: int | None = None,
    *,
    alpha: float = ALPHA,
    bonferroni: bool = True,
    all_clients: bool = False,
) -> DataFrame:
    """Return one row per service in the log, with its drift status and tested ``features`` by descending PSI."""

    def materialize_live_windows() -> DataFrame:
        recent = get_latest_predictions(log, WATCHED, window, all_clients=all_clients)
        return materialize(
            recent.selectExpr(
                "service", *WATCHED, "count(*) OVER (PARTITION BY service) AS live_rows"
            )
        )

    baseline = build_serving_baseline(houses)
    live, _ = run_concurrently(
        log.sparkSession, materialize_live_windows, lambda: baseline.totals
    )
    tests = baseline.test(
        live.where(f"live_rows >= {MIN_LIVE_ROWS}"),
        ["service"],
        alpha=alpha,
        bonferroni=bonferroni,
    )
    position = f"array_position({text_array(WATCHED)}, feature)"
    result_struct = f"struct({comma_join(name for name in tests.columns if name not in ('service', 'live_rows', 'alpha'))})"
    service_results = tests.groupBy("service").agg(
        *exprs(
            "max(alpha) AS alpha",
            f"sort_array(collect_list(if(shifted, struct({position}, feature), NULL))).feature AS shifted_features",
            f"sort_array(collect_list(struct(-round(psi, 4), {position}, {result_struct} AS finding))).finding AS features",
        )
    )
    sample_sizes = (
        log.selectExpr("service", "0L AS live_rows")
        .union(live.select("service", "live_rows"))
        .groupBy("service")
        .agg(*exprs("max(live_rows) AS live_rows"))
    )
    status_conditions = {
        TOO_FEW_ROWS: f"live_rows < {MIN_LIVE_ROWS}",
        DRIFTED: "array_size(shifted_features) > 0",
    }
    return sample_sizes.join(service_results, "service", "left").selectExpr(
        "service",
        "live_rows",
        f"{case_when(status_conditions, STABLE)} AS status",
        "alpha",
        "coalesce(array_size(features), 0) AS features_tested",
        "coalesce(shifted_features, array()) AS shifted_features",
        "coalesce(features, array()) AS features",
    )


def _report_to_gauges(report: DataFrame, run_at: int) -> DataFrame:
    """Convert the report to metric samples. Services with too few rows to analyse emit only their sample size."""
    is_analysed = f"status != '{TOO_FEW_ROWS}'"
    service_metrics = f"""stack(3, '{DRIFT_SAMPLE_SIZE}', double(live_rows),
                           '{SHIFTED_FEATURES}', if({is_analysed}, double(array_size(shifted_features)), NULL),
                           '{LAST_DRIFT_RUN}', if({is_analysed}, {run_at}D, NULL)) AS (metric, reading)"""
    per_feature = report.selectExpr(
        "service", "computed_at", "inline(features)"
    ).selectExpr(
        "service",
        "computed_at",
        "feature",
        f"'{DRIFT_PSI}' AS metric",
        "psi AS reading",
    )
    per_service = report.selectExpr(
        "service", "computed_at", "'' AS feature", service_metrics
    ).where("reading IS NOT NULL")
    return per_service.union(per_feature)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    window: int = WINDOW,
    alpha: float = ALPHA,
    correction: bool = True,
    all_clients: bool = False,
    prediction_log: str | None = None,
) -> DataFrame:
    """Test each service's latest predictions against the training houses, feature by feature.

    Publishes ``drift_report``, one nested JSON document per service, and ``drift_gauges``. ``correction``
    applies the Bonferroni correction, dividing alpha by the number of features. ``prediction_log`` is the path of
    the serving stream's log, to read instead of the collected service log.
    """
    out = output_folder(spark, out)
    run_at = int(time.time())
    houses = read_houses(spark, data_dir)
    log = (
        AppendLog(spark, prediction_log).read()
        if prediction_log
        else read_table(spark, data_dir, "service_log")
    )
    analysis = analyse_service_drift(
        log, houses, window, alpha=alpha, bonferroni=correction, all_clients=all_clients
    )
    settings = {
        "window_size": str(window or WINDOW),
        "bonferroni": str(correction),
        "all_clients": str(all_clients),
    }
    report = materialize(
        with_columns(
            analysis, computed_at=time_bucket_start(str(run_at), 1), **settings
        )
    )
    FileExport(spark, f"{out}/drift_report", "json").replace(report)
    Snapshot(spark, f"{out}/drift_gauges").replace(_report_to_gauges(report, run_at))
    return report.selectExpr("service", "inline(features)").select("service", *_VERDICT)


def drift_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's drift status and highest-PSI features, using a wider window and an uncorrected alpha."""
    log = read_table(spark, data_dir, "service_log")
    houses = read_houses(spark, data_dir)
    return analyse_service_drift(log, houses, WIDE_WINDOW, bonferroni=False).selectExpr(
        "service",
        "live_rows",
        "status",
        "features_tested",
        "shifted_features",
        f"slice(features.feature, 1, {TOP_FEATURES}) AS top_features",
    )


def recent_production_predictions(
    spark: SparkSession, data_dir: str, *, window: int | None = WINDOW
) -> DataFrame:
    """Return each service's latest production predictions as typed columns."""
    columns = ("ts", "request_id", "neighborhood", "gr_liv_area", SERVED_PRICE)
    recent = get_latest_predictions(
        read_table(spark, data_dir, "service_log"), columns, window
    )
    return recent.select("log_id", "service", "recency", *columns)


def approx_daily_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric field's Kolmogorov-Smirnov distance from the training data, per service and day."""
    baseline = build_serving_baseline(read_houses(spark, data_dir))
    served = predictions(
        read_table(spark, data_dir, "service_log"), ["service", "ts", *baseline.numeric]
    )
    daily = with_columns(served.where("ts IS NOT NULL"), log_date="date(ts)")
    return baseline.approximate_distance(daily, ["service", "log_date"]).where(
        f"live_count >= {MIN_LIVE_ROWS}"
    )


def _read_houses_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return null_to_token(read_houses(spark, data_dir)), null_to_token(
        read_table(spark, data_dir, "listings")
    )


def listing_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the listings and the sold houses."""
    houses, listings = _read_houses_and_listings(spark, data_dir)
    baseline = Baseline(houses, NUMERIC_FEATURES, TEXT_FEATURES)
    comparison = baseline.compare_bins(baseline.bin_counts(listings)).join(
        baseline.edges, "feature", "left"
    )
    feature_psi = comparison.selectExpr(
        "feature",
        "coalesce(array_size(edges) + 1, categories) AS bins",
        "psi",
        f"{PSI_SEVERITY} AS magnitude",
    )
    return add_missing_features(feature_psi, FEATURES)


def listing_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact Kolmogorov-Smirnov test on each numeric feature, comparing all listings with all sold houses."""
    houses, listings = _read_houses_and_listings(spark, data_dir)
    baseline = Baseline(houses, numeric=NUMERIC_FEATURES)
    tests = baseline.kolmogorov_smirnov(listings).drop("ref_count", "ref_mean")
    report = add_missing_features(baseline.sizes, NUMERIC_FEATURES).join(
        tests, "feature", "left"
    )
    return report.fillna(0, ["ref_count", "live_count"]).selectExpr(
        "feature",
        "ref_count",
        "live_count",
        "ref_mean",
        "live_mean",
        "statistic",
        "round(p_value, 6) AS p_value",
    )


def listing_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each text feature and report listing categories unseen in training."""
    houses, listings = _read_houses_and_listings(spark, data_dir)
    baseline = Baseline(houses, text=TEXT_FEATURES)
    return baseline.compare_bins(baseline.bin_counts(listings)).selectExpr(
        "feature",
        "categories",
        "chi_square AS statistic",
        "round(chi_square_p, 6) AS p_value",
        "new_categories",
    )


def _draw_control_and_shifted_samples(
    houses: DataFrame, size: int, seed: int
) -> DataFrame:
    control = sample(houses, size, seed=seed)
    shifted = sample(
        houses.where("overall_qual >= 8 AND gr_liv_area > 2000"),
        size,
        replace=True,
        seed=seed,
    )
    return control.selectExpr("'quiet' AS sample", "*").union(
        shifted.selectExpr("'loud'", "*")
    )


def reference_resample(
    spark: SparkSession, data_dir: str, *, size: int = WINDOW, seed: int = SEED
) -> DataFrame:
    """Draw drift test samples: a random control (``quiet``) and one of large, high-quality houses (``loud``)."""
    return _draw_control_and_shifted_samples(
        read_houses(spark, data_dir).select(HOUSE_ID, "overall_qual", "gr_liv_area"),
        size,
        seed,
    )


def drift_self_check(
    spark: SparkSession, data_dir: str, *, size: int = WINDOW, seed: int = SEED
) -> DataFrame:
    """Run the drift tests on the control and shifted samples to check that they can detect a known shift."""
    houses = read_houses(spark, data_dir)
    samples = materialize(
        _draw_control_and_shifted_samples(_to_serving_format(houses), size, seed)
    )
    return (
        build_serving_baseline(houses)
        .test(samples, ["sample"])
        .select("sample", *_VERDICT)
    )
