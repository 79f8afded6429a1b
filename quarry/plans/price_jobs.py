"""Ledger and price-direction jobs over ``block_files`` and ``price_candles``.

The stages hand off through Parquet tables: block files become a
transactions table, candles plus minute activity become the feature table,
and the model stage reads the feature table and appends metrics to a CSV log.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import direction_model, ledger, learn, timeseries, valuation
from quarry.session import reliable_checkpoint, run_dir
from quarry.sources.paths import committed
from quarry.sources.tables import (
    export_csv,
    load_table,
    no_candles,
    read_prices,
    read_table,
    scan_binary_files,
    write_table,
)
from quarry.sources.textfiles import METRICS_SCHEMA, log_metrics

log = logging.getLogger(__name__)

RUN_ID = "gbt_with_rolling_features_run_01"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "block_files")


def _candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "price_candles")


# ---------------------------------------------------------------- ledger


def block_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block files to ingest with their sizes; contents are not read."""
    return ledger.list_block_files(_files(spark, tables_dir))


def decode_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per readable block of every file."""
    return ledger.decode_blocks(_files(spark, tables_dir))


def block_decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every file decoded and why decoding stopped."""
    return ledger.decode_report(_files(spark, tables_dir))


TX_COLUMNS = ["block_timestamp", "n_inputs", "n_outputs", "total_amount_satoshi", "total_amount_btc", "timestamp_utc"]


def ingest_transactions(files: DataFrame, path: str) -> DataFrame:
    """Decode block files into the transactions table at ``path`` and reload it.

    The file listing (count and names) is written beside it as CSV.
    """
    listing = ledger.list_block_files(files)
    export_csv(listing.select("path", "length"), f"{path}_files", mode="overwrite")
    names = [r.path for r in listing.select("path").orderBy("path").limit(3).collect()]
    log.info("ingesting %d block files, such as %s", listing.count(), names)
    tx = ledger.decode_transactions(files).select(*TX_COLUMNS)
    write_table(tx, path, mode="overwrite")
    return files.sparkSession.read.parquet(path)


def blocks_to_transactions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flat transactions table of every readable block; stored as Parquet."""
    out_dir = out_dir or run_dir(spark, "transactions")
    return ingest_transactions(_files(spark, tables_dir), f"{out_dir}/transactions")


def raw_block_files(spark: SparkSession, folder: str, out_dir: str | None = None, name: str = "blk*.dat") -> DataFrame:
    """The transactions table from the folders of ledger nodes below ``folder``.

    Only files whose own name matches ``name`` are read; nodes keep others beside them.
    """
    out_dir = out_dir or run_dir(spark, "raw_block_files")
    return ingest_transactions(scan_binary_files(spark, folder, name), f"{out_dir}/transactions")


def unique_blocks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each ledger block once, however many files hold it.

    The decoded blocks are stored once, then the transactions of one copy of each.
    """
    out_dir = out_dir or run_dir(spark, "unique_blocks")
    write_table(ledger.name_blocks(_files(spark, tables_dir)), f"{out_dir}/blocks", mode="overwrite")
    named = read_table(spark, f"{out_dir}/blocks")
    write_table(ledger.unique_blocks(named), f"{out_dir}/unique_blocks", mode="overwrite")
    unique = read_table(spark, f"{out_dir}/unique_blocks")
    chosen = unique.select(F.col("first_path").alias("path"), "block_index")
    kept = named.select("path", "block_index", "transactions").join(chosen, ["path", "block_index"], "left_semi")
    write_table(ledger.flatten_transactions(kept).select(*TX_COLUMNS), f"{out_dir}/transactions", mode="overwrite")
    return unique.drop("block_index")


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.decode_transactions(_files(spark, tables_dir)).select(*TX_COLUMNS)


def minute_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain activity per UTC minute."""
    return ledger.window_activity(_transactions(spark, tables_dir), "1 minute")


def hourly_chain_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain activity per UTC hour."""
    return ledger.window_activity(_transactions(spark, tables_dir), "1 hour")


def approx_tx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily quantiles of transaction totals."""
    return ledger.daily_amount_quantiles(_transactions(spark, tables_dir))


# ---------------------------------------------------------------- candles and features


def normalize_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles with feature names and a UTC timestamp."""
    return timeseries.normalize_prices(_candles(spark, tables_dir))


def candle_time_slice(spark: SparkSession, tables_dir: str, start: str = "2016-10-30 01:00:00",
                      end: str = "2016-10-30 02:00:00") -> DataFrame:
    """Normalized candles between two UTC times, both included."""
    return timeseries.time_slice(normalize_candles(spark, tables_dir), start, end, epoch_col="unix_timestamp")


FEATURE_COLUMNS = [
    "exchange", "timestamp_utc", "unix_timestamp", "price_open", "price_high", "price_low", "price_close",
    "volume_btc", "volume_currency", "weighted_price", "tx_count", "tx_volume_btc", "avg_inputs", "avg_outputs",
]


def build_features(candles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every candle with the chain activity of its minute, zeros where there is none."""
    activity = ledger.window_activity(transactions, "1 minute")
    return timeseries.join_activity(timeseries.normalize_prices(candles), activity).select(*FEATURE_COLUMNS)


def minute_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the block files, then build and store the minute feature table."""
    out_dir = out_dir or run_dir(spark, "minute_features")
    tx = ingest_transactions(_files(spark, tables_dir), f"{out_dir}/transactions")
    write_table(build_features(_candles(spark, tables_dir), tx), f"{out_dir}/features", mode="overwrite")
    return read_table(spark, f"{out_dir}/features")


def candle_csv_features(block_files: DataFrame, candle_files: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """The minute feature table from CSV candles; ``candle_files`` gives each exchange's path.

    The files need not name their exchange nor hold the optional columns, which
    are then null.
    """
    spark = block_files.sparkSession
    out_dir = out_dir or run_dir(spark, "candle_csv_features")
    candles = reduce(DataFrame.unionByName, [read_prices(spark, p, e) for e, p in candle_files.items()], no_candles(spark))
    tx = ingest_transactions(block_files, f"{out_dir}/transactions")
    write_table(build_features(candles, tx), f"{out_dir}/features", mode="overwrite")
    return read_table(spark, f"{out_dir}/features")


def hourly_candles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles per exchange."""
    return timeseries.hourly_candles(_candles(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_features(_candles(spark, tables_dir), _transactions(spark, tables_dir))


def chain_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much money moved on the chain each hour, in the currency of every exchange."""
    return valuation.hourly_value(_transactions(spark, tables_dir), _candles(spark, tables_dir))


def activity_price_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether chain activity foretells price moves, up to an hour before and after them."""
    return valuation.activity_price_lag(_features(spark, tables_dir))


def direction_labels(spark: SparkSession, tables_dir: str, horizon: int = 10, threshold: float = 0.001) -> DataFrame:
    """Candles labelled by whether the close ``horizon`` rows later is higher by more than ``threshold``."""
    return timeseries.direction_labels(_features(spark, tables_dir), horizon, threshold)


def direction_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up and not-up labels per exchange."""
    return timeseries.label_balance(direction_labels(spark, tables_dir))


def rolling_hour_features(spark: SparkSession, tables_dir: str, rows: int = 60) -> DataFrame:
    """Labelled candles with one-hour rolling features."""
    return timeseries.rolling_features(direction_labels(spark, tables_dir), rows)


def keyed_train_test_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Train or test for every feature row, from a seeded hash of exchange and minute."""
    rows = timeseries.keyed_split(rolling_hour_features(spark, tables_dir), test_fraction, seed)
    return rows.select("exchange", "timestamp_utc", "split")


# ---------------------------------------------------------------- model


@dataclass
class DirectionConfig:
    """Paths and parameters of the price-direction job."""

    block_files: str
    candles: str
    work_dir: str
    #: ``parquet`` for a stored listing with contents, ``binaryFile`` for the files themselves
    block_format: str = "parquet"
    #: ``parquet`` or ``csv``
    candle_format: str = "parquet"
    #: the exchange of CSV candles that do not name it
    exchange: str | None = None
    horizon: int = 10
    threshold: float = 0.001
    rolling_rows: int = 60
    test_size: float = 0.2
    seed: int = 42
    run_id: str = RUN_ID
    gbt: dict = field(default_factory=dict)

    @classmethod
    def from_mapping(cls, conf: dict) -> "DirectionConfig":
        """Build from one parsed configuration (for example JSON or YAML).

        ``paths`` holds ``block_files``, ``candles`` and ``work_dir``; the other
        keys, at the top level or under ``params``, override the defaults.
        """
        paths = conf.get("paths", conf)
        params = {**{k: v for k, v in conf.items() if k not in ("paths", "params")}, **conf.get("params", {})}
        known = {f for f in cls.__dataclass_fields__ if f not in ("block_files", "candles", "work_dir")}
        extra = {k: v for k, v in params.items() if k in known}
        return cls(block_files=paths["block_files"], candles=paths["candles"], work_dir=paths["work_dir"], **extra)

    @property
    def transactions_path(self) -> str:
        return f"{self.work_dir}/transactions"

    @property
    def features_path(self) -> str:
        return f"{self.work_dir}/features"

    @property
    def metrics_path(self) -> str:
        return f"{self.work_dir}/metrics_log"

    @property
    def model_path(self) -> str:
        return f"{self.work_dir}/model"


def label_features(features: DataFrame, cfg: DirectionConfig) -> DataFrame:
    """Labelled candles, stored once because balance, frames and row numbers all read them."""
    return reliable_checkpoint(timeseries.direction_labels(features, cfg.horizon, cfg.threshold))


def fit_direction_model(labelled: DataFrame, cfg: DirectionConfig):
    """Fit the boosted trees on the train rows; returns ``(model, split rows)``."""
    rolled = timeseries.rolling_features(labelled, cfg.rolling_rows)
    rows = timeseries.keyed_split(rolled, cfg.test_size, cfg.seed).persist()
    model = direction_model.train_gbt(rows.where(F.col("split") == "train"), seed=cfg.seed, **cfg.gbt)
    return model, rows


def run_direction_model(spark: SparkSession, cfg: DirectionConfig) -> DataFrame:
    """Read the feature table, train, evaluate on the test split and append three metric rows."""
    labelled = label_features(read_table(spark, cfg.features_path), cfg)
    balance = timeseries.label_balance(labelled, by=()).orderBy("label")
    export_csv(balance, f"{run_dir(spark, 'label_distribution')}/{cfg.run_id}", single_file=True)
    log.info("label distribution: %s", {r.label: r.n for r in balance.collect()})
    model, rows = fit_direction_model(labelled, cfg)
    test = rows.where(F.col("split") == "test")
    scored = direction_model.predict_gbt(model, test)
    auc_rows = learn.roc_auc(scored.select(F.col("probability").alias("score"), F.col("label").cast("double")), by=()).collect()
    auc = auc_rows[0].auc if auc_rows else None
    sizes = rows.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    ).first()
    now = datetime.now(timezone.utc)
    metrics = spark.createDataFrame(
        [
            (cfg.run_id, "evaluation", "auc", auc, now),
            (cfg.run_id, "data_split", "training_set_size", float(sizes.train), now),
            (cfg.run_id, "data_split", "test_set_size", float(sizes.test), now),
        ],
        METRICS_SCHEMA,
    )
    log_metrics(metrics, cfg.metrics_path)
    rows.unpersist()
    return metrics


def _config(spark: SparkSession, tables_dir: str, out_dir: str | None, name: str) -> DirectionConfig:
    return DirectionConfig(
        block_files=f"{tables_dir.rstrip('/')}/block_files.parquet",
        candles=f"{tables_dir.rstrip('/')}/price_candles.parquet",
        work_dir=out_dir or run_dir(spark, name),
    )


def read_block_input(spark: SparkSession, cfg: DirectionConfig) -> DataFrame:
    """Block files in the configured format."""
    readers = {"parquet": spark.read.parquet, "binaryFile": lambda path: scan_binary_files(spark, path)}
    return readers[cfg.block_format](cfg.block_files)


def read_candle_input(spark: SparkSession, cfg: DirectionConfig) -> DataFrame:
    """Candles in the configured format."""
    readers = {"parquet": spark.read.parquet, "csv": lambda path: read_prices(spark, path, exchange=cfg.exchange)}
    return readers[cfg.candle_format](cfg.candles)


def run_pipeline(spark: SparkSession, cfg: DirectionConfig) -> DataFrame:
    """Block files and candles to logged model metrics, restartable by stage.

    Each stage writes its table under ``cfg.work_dir``; a rerun starts at the
    first stage whose table is missing or unfinished and recomputes every stage after it.
    """
    redo = not committed(spark, cfg.transactions_path)
    if redo:
        ingest_transactions(read_block_input(spark, cfg), cfg.transactions_path)
    if redo or not committed(spark, cfg.features_path):
        redo = True
        tx = read_table(spark, cfg.transactions_path)
        write_table(build_features(read_candle_input(spark, cfg), tx), cfg.features_path, mode="overwrite")
    return run_direction_model(spark, cfg)


def direction_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table, then train, evaluate and log the direction model."""
    cfg = _config(spark, tables_dir, out_dir, "direction_model")
    tx = ingest_transactions(read_block_input(spark, cfg), cfg.transactions_path)
    write_table(build_features(read_candle_input(spark, cfg), tx), cfg.features_path, mode="overwrite")
    return run_direction_model(spark, cfg)


def price_direction_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole restartable pipeline from raw inputs to metric rows."""
    return run_pipeline(spark, _config(spark, tables_dir, out_dir, "price_direction"))


def direction_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability and predicted class for every test row."""
    cfg = _config(spark, tables_dir, None, "direction_predictions")
    model, rows = fit_direction_model(label_features(_features(spark, tables_dir), cfg), cfg)
    scored = direction_model.predict_gbt(model, rows.where(F.col("split") == "test"))
    return scored.select("exchange", "timestamp_utc", "label", "probability", "prediction")


def train_direction_gbt(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the direction model on the train split and save it; returns feature importances."""
    cfg = _config(spark, tables_dir, out_dir, "direction_gbt")
    model, rows = fit_direction_model(label_features(_features(spark, tables_dir), cfg), cfg)
    model.write().overwrite().save(cfg.model_path)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    n_train = rows.where(F.col("split") == "train").count()
    out = spark.createDataFrame(
        [(name, float(v), cfg.model_path, n_train) for name, v in zip(timeseries.MODEL_FEATURES, importances)],
        "feature string, importance double, model_path string, training_rows bigint",
    )
    rows.unpersist()
    return out


def forecast(features: DataFrame, model_path: str, horizon: int = 10, rows: int = 60) -> DataFrame:
    """The stored model's forecast for each exchange's newest candles.

    A candle without momentum has no forecast.
    """
    newest = reliable_checkpoint(timeseries.newest_rows(features, horizon, rows))
    known = newest.where("price_momentum is not null")
    scored = direction_model.predict_gbt(direction_model.load_gbt(model_path), known)
    unknown = newest.where("price_momentum is null").withColumns({"probability": F.lit(None), "prediction": F.lit(None)})
    return scored.unionByName(unknown).select(
        "exchange", "unix_timestamp", "timestamp_utc", "price_close", "tx_count", "tx_volume_btc", "price_momentum",
        "tx_volume_btc_1h_avg", "tx_count_1h_max", "probability", "prediction",
    )


def direction_forecast_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Price direction of the newest candles, whose outcome is not known yet.

    ``model_path`` is a model stored by :func:`train_direction_gbt`; without it, one is
    trained and stored first.
    """
    cfg = _config(spark, tables_dir, None, "direction_forecast")
    tx = ingest_transactions(read_block_input(spark, cfg), cfg.transactions_path)
    write_table(build_features(read_candle_input(spark, cfg), tx), cfg.features_path, mode="overwrite")
    features = read_table(spark, cfg.features_path)
    if model_path is None:
        model, rows = fit_direction_model(label_features(features, cfg), cfg)
        rows.unpersist()
        model.write().overwrite().save(cfg.model_path)
    return forecast(features, model_path or cfg.model_path, cfg.horizon, cfg.rolling_rows)


@dataclass
class TimeFold:
    """Rows to train on and the rows of the period after them."""

    number: int
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    #: how many test rows are labelled 1
    test_up: int


def time_folds(rows: DataFrame, folds: int = 4, gap: int = 10) -> list[TimeFold]:
    """Cut labelled candles into periods to train on the past and judge on what follows.

    The rows' time is cut into ``folds + 1`` equal spans; fold ``k`` tests on span ``k + 1`` and
    trains on all before it.  The latest ``gap`` rows of each exchange there are left out, because
    their outcome may lie in the tested time.  Without rows there are no folds.
    """
    rows = direction_model.in_large_tasks(reliable_checkpoint(timeseries.time_spans(reliable_checkpoint(rows), folds + 1)))
    train = lambda fold: (F.col("span") <= fold) & (F.col("rows_after")[fold - 1] >= gap)
    test = lambda fold: F.col("span") == fold + 1
    numbers = range(1, folds + 1)
    sizes = rows.agg(
        F.count("*").alias("all"),
        *[F.count_if(train(f)).alias(f"train{f}") for f in numbers],
        *[F.count_if(test(f)).alias(f"test{f}") for f in numbers],
        *[F.count_if(test(f) & (F.col("label") == 1)).alias(f"up{f}") for f in numbers],
    ).first()
    return [
        TimeFold(f, rows.where(train(f)), rows.where(test(f)), sizes[f"train{f}"], sizes[f"test{f}"], sizes[f"up{f}"])
        for f in numbers
        if sizes["all"]
    ]


def backtest(rows: DataFrame, folds: int = 4, gap: int = 10, **gbt) -> DataFrame:
    """Train on the past and judge on the period after it: ``(fold, train_rows, test_rows, auc)``.

    ``rows`` are labelled candles with rolling features, cut by :func:`time_folds`.  ``auc`` is null
    if a class or the training rows are missing.
    """
    spark = rows.sparkSession
    scored = [rows.select(F.lit(0).alias("fold"), F.lit(0.0).alias("score"), F.lit(0.0).alias("label")).limit(0)]
    parts = time_folds(rows, folds, gap)
    for part in parts:
        if part.train_rows and part.test_rows:
            tested = direction_model.predict_gbt(direction_model.train_gbt(part.train, **gbt), part.test)
            scored.append(tested.select(F.lit(part.number).alias("fold"), F.col("probability").alias("score"), F.col("label").cast("double")))
    auc = learn.roc_auc(reliable_checkpoint(reduce(DataFrame.unionByName, scored)), by=("fold",))
    known = [(part.number, part.train_rows, part.test_rows) for part in parts]
    return spark.createDataFrame(known, "fold int, train_rows long, test_rows long").join(auc, "fold", "left").select(
        "fold", "train_rows", "test_rows", "auc"
    )


def direction_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the direction model ranks price moves of periods after its training."""
    return backtest(rolling_hour_features(spark, tables_dir))


def choose_direction_model(rows: DataFrame, cfg: DirectionConfig, folds: int = 4, gap: int = 10) -> DataFrame:
    """Compare the direction models on later periods and keep the best: ``(candidate, folds, mean_auc, chosen)``.

    Only folds of :func:`time_folds` with training rows and both labels among the test rows count.  The candidate
    with the highest mean AUC, the first by name if equal, is trained on all ``rows`` and stored at
    ``cfg.model_path``, ready for :func:`forecast`.  Every fold's AUC is added to the metrics log.
    Without a fold that counts, none is chosen or stored.
    """
    spark = rows.sparkSession
    rows = reliable_checkpoint(rows)
    trainers = {
        "gbt": lambda train: direction_model.train_gbt(train, seed=cfg.seed, **cfg.gbt),
        "logistic": direction_model.train_logistic,
        "momentum": direction_model.momentum_model,
    }
    parts = [p for p in time_folds(rows, folds, gap) if p.train_rows and 0 < p.test_up < p.test_rows]
    means = dict.fromkeys(trainers)
    if parts:
        scored = []
        for part in parts:
            for name, train in trainers.items():
                tested = part.test if name == "momentum" else direction_model.predict_gbt(train(part.train), part.test)
                score = F.col("price_momentum" if name == "momentum" else "probability").alias("score")
                scored.append(tested.select(F.lit(name).alias("candidate"), F.lit(part.number).alias("fold"), score, F.col("label").cast("double")))
        # one row for each candidate and fold
        found = learn.roc_auc(reliable_checkpoint(reduce(DataFrame.unionByName, scored)), by=("candidate", "fold")).collect()
        now = datetime.now(timezone.utc)
        logged = [(cfg.run_id, f"backtest_fold_{r.fold}", f"auc_{r.candidate}", r.auc, now) for r in found]
        log_metrics(spark.createDataFrame(logged, METRICS_SCHEMA), cfg.metrics_path)
        means = {name: sum(sorted(r.auc for r in found if r.candidate == name)) / len(parts) for name in trainers}
    best = min(means, key=lambda name: (-means[name], name)) if parts else None
    if best:
        trainers[best](rows).write().overwrite().save(cfg.model_path)
    return spark.createDataFrame(
        [(name, len(parts), mean, name == best) for name, mean in means.items()],
        "candidate string, folds long, mean_auc double, chosen boolean",
    )


def direction_model_choice_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the boosted trees beat simpler models on later periods; the best one is stored for forecasts."""
    return choose_direction_model(rolling_hour_features(spark, tables_dir), _config(spark, tables_dir, out_dir, "direction_model_choice"))
