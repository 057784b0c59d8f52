"""Training, comparing and applying the ad-versus-game classifiers.

Every job builds the example table once (training text -> 2,048-wide examples -> hash split),
cuts its lineage with a reliable checkpoint in the shared folder, fits the scaler on training
rows only, and keeps the scaled examples cached for all fits that follow. The test part takes no
part in fitting or in the reported measures. Fitted models are saved together with their scaler under timestamped names in the
workspace of the training source, and every fit appends a row to the metrics log.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.functions import decisions, paths
from hushline.operators import examples as ex
from hushline.operators import models as m
from hushline.plans import capture, training_text
from hushline.sources.tables import table_path
from hushline.streaming.sinks import exists, fingerprint
from hushline.workspace import Workspace

N_BINS = training_text.N_BINS
# Regularization values recommended for the logistic classifier.
RECOMMENDED_REG_PARAMS = [0.0001, 0.0005, 0.001]
# Boosted-tree iteration grid.
GBT_ITERATIONS = [10, 30]
# Hidden layers of the perceptron grid.
MLP_HIDDEN_LAYERS = [[5, 4], [100], [100, 100], [100, 100, 100], [200], [400], [600]]
# Parallel fits in sweeps; each fit is itself distributed.
FIT_PARALLELISM = 4


def regularization_candidates(full: bool = True) -> list[float]:
    """Candidates ``10 / 1.5**k`` for k = 0..30 (k = 0..2 when ``full`` is false)."""
    return [10.0 / 1.5 ** k for k in range(31 if full else 3)]


def source_workspace(spark: SparkSession, tables_dir: str) -> Workspace:
    """Models and metrics of these tables. Changed training text begins anew, so that nothing trained on
    the old one is shown or used for it."""
    return Workspace.from_session(spark).for_source(tables_dir, fingerprint(spark, table_path(tables_dir, "tagged_lines")))


@dataclass
class Prepared:
    """Scaled examples by part; those for training and validation are cached for repeated fits."""

    scaler: object
    train: DataFrame
    validation: DataFrame
    test: DataFrame
    n_train: int
    n_validation: int
    n_ad: int
    n_game: int
    workspace: Workspace
    run_id: str

    def pipeline(self, classifier_model) -> PipelineModel:
        return PipelineModel(stages=[self.scaler, classifier_model])

    def release(self) -> None:
        self.train.unpersist()
        self.validation.unpersist()


def prepare(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> Prepared:
    return prepare_examples(training_text.training_examples(spark, tables_dir, n_bins),
                            source_workspace(spark, tables_dir))


def prepare_examples(examples: DataFrame, workspace: Workspace) -> Prepared:
    """Split and scale examples (``sample_id, label, intensities``) of any source."""
    return scale_parts(split_examples(examples), workspace)


def split_examples(examples: DataFrame) -> DataFrame:
    """Examples with their part and feature vector, stored once for all that follows."""
    return m.with_features(training_text.with_split(examples)).select(
        "sample_id", "label", "part", m.FEATURES).checkpoint()


def scale_parts(examples: DataFrame, workspace: Workspace) -> Prepared:
    train = examples.where(F.col("part") == "train")
    scaler_model = m.scaler().fit(train)
    scaled = scaler_model.transform(examples)
    train_s = scaled.where(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    validation_s = scaled.where(F.col("part") == "validation").persist(StorageLevel.MEMORY_AND_DISK)
    counts = examples.agg(*[F.count_if(c) for c in (
        F.col("part") == "train", F.col("part") == "validation", F.col("label") == 1.0, F.col("label") == 0.0)]).first()
    return Prepared(scaler_model, train_s, validation_s, scaled.where(F.col("part") == "test"), *counts, workspace, uuid.uuid4().hex)


def _auc_pair(fitted, train: DataFrame, validation: DataFrame) -> tuple:
    return (m.area_under_roc(fitted.transform(train)), m.area_under_roc(fitted.transform(validation)))


def _f1_pair(fitted, train: DataFrame, validation: DataFrame) -> tuple:
    return (m.weighted_f1(fitted.transform(train)), m.weighted_f1(fitted.transform(validation)))


def _fit_logistic(p: Prepared, reg_param: float, elastic_net: float, max_iter: int,
                  train: DataFrame | None = None, save: str | None = None) -> dict:
    train = p.train if train is None else train
    fitted = m.logistic(max_iter, reg_param, elastic_net).fit(train)
    train_auc, validation_auc = _auc_pair(fitted, train, p.validation)
    path = m.save_pipeline(p.pipeline(fitted), p.workspace.models, save) if save else None
    return {"fitted": fitted, "train_auc": train_auc, "validation_auc": validation_auc,
            "model_path": path}


# Saved models that score frames; other jobs save their models under other names.
AD_MODEL = "ad-model"


def _log(spark: SparkSession, p: Prepared, rows: list[dict]) -> None:
    m.append_metrics(spark, p.workspace.metrics, rows)


def train_ad_model(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                   reg_param: float = 0.0001, elastic_net_param: float = 0.0,
                   max_iter: int = 3000) -> DataFrame:
    """Train the logistic ad classifier, save it with its scaler, log and report its AUCs."""
    p = prepare(spark, tables_dir, n_bins)
    try:
        r = fit_ad_model(spark, p, reg_param, elastic_net_param, max_iter)
        return spark.createDataFrame(
            [("logistic", p.n_train, r["train_auc"], r["validation_auc"], float(reg_param),
              float(elastic_net_param))],
            "model string, n_train bigint, train_auc double, validation_auc double, "
            "reg_param double, elastic_net_param double")
    finally:
        p.release()


def fit_ad_model(spark: SparkSession, p: Prepared, reg_param: float = 0.0001,
                 elastic_net_param: float = 0.0, max_iter: int = 3000) -> dict:
    """Fit the logistic ad classifier, save it with its scaler and log its AUCs."""
    r = _fit_logistic(p, reg_param, elastic_net_param, max_iter, save=AD_MODEL)
    params = {"elasticNetParam": elastic_net_param, "maxIter": max_iter, "regParam": reg_param}
    _log(spark, p, [{"run_id": p.run_id, "model": "logistic", "n_train": p.n_train,
                     "metric": "areaUnderROC", "train_value": r["train_auc"],
                     "validation_value": r["validation_auc"],
                     "params": m.sorted_params(params), "model_path": r["model_path"]}])
    return r


def _logistic_sweep(spark, p: Prepared, reg_params: list[float], elastic_net: float,
                    max_iter: int) -> list[dict]:
    def one(reg):
        r = _fit_logistic(p, reg, elastic_net, max_iter)
        return {"reg_param": reg, **r}

    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        results = list(pool.map(one, reg_params))
    _log(spark, p, [
        {"run_id": p.run_id, "model": "logistic", "n_train": p.n_train, "metric": "areaUnderROC",
         "train_value": r["train_auc"], "validation_value": r["validation_auc"],
         "params": m.sorted_params({"elasticNetParam": elastic_net, "maxIter": max_iter,
                                    "regParam": r["reg_param"]})}
        for r in results])
    return results


def logistic_grid(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                  reg_params: list[float] | None = None, max_iter: int = 3000) -> DataFrame:
    """Fit the logistic classifier at the recommended regularization values."""
    p = prepare(spark, tables_dir, n_bins)
    try:
        results = _logistic_sweep(spark, p, reg_params or RECOMMENDED_REG_PARAMS, 0.0, max_iter)
        return spark.createDataFrame(
            [(float(r["reg_param"]), 0.0, p.n_train, r["train_auc"], r["validation_auc"]) for r in results],
            "reg_param double, elastic_net_param double, n_train bigint, train_auc double, "
            "validation_auc double")
    finally:
        p.release()


def regularization_sweep(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                         full: bool = True, max_iter: int = 3000) -> DataFrame:
    """Fit the logistic classifier at every candidate ``10 / 1.5**k``."""
    p = prepare(spark, tables_dir, n_bins)
    try:
        results = _logistic_sweep(spark, p, regularization_candidates(full), 0.0, max_iter)
        return spark.createDataFrame(
            [(float(r["reg_param"]), p.n_train, r["train_auc"], r["validation_auc"]) for r in results],
            "reg_param double, n_train bigint, train_auc double, validation_auc double")
    finally:
        p.release()


LEARNING_FRACTIONS = [round(0.1 * k, 1) for k in range(1, 11)]


def learning_curve(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                   fractions: list[float] | None = None, seed: int = 11,
                   max_iter: int = 3000) -> DataFrame:
    """Retrain on growing random shares of the training part.

    Each example is kept when a hash of (seed, sample id) falls below the fraction: a
    Bernoulli draw without replacement that is reproducible, independent of partitioning, and
    nested (every smaller subset is inside every larger one).
    """
    p = prepare(spark, tables_dir, n_bins)
    try:
        draw = ex.uniform_from_key(F.col("sample_id"), f"{seed}:learning:")

        def one(f):
            subset = p.train if f >= 1.0 else p.train.where(draw < F.lit(f))
            n = subset.count()
            if n == 0:
                return {"fraction": f, "n_train": 0, "train_auc": None,
                        "validation_auc": None}
            r = _fit_logistic(p, 0.0001, 0.0, max_iter, train=subset)
            return {"fraction": f, "n_train": n, **r}

        with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
            results = list(pool.map(one, fractions or LEARNING_FRACTIONS))
        _log(spark, p, [
            {"run_id": p.run_id, "model": "logistic", "n_train": r["n_train"],
             "metric": "areaUnderROC", "train_value": r["train_auc"],
             "validation_value": r["validation_auc"],
             "params": m.sorted_params({"fraction": r["fraction"], "regParam": 0.0001})}
            for r in results])
        return spark.createDataFrame(
            [(float(r["fraction"]), int(r["n_train"]), r["train_auc"], r["validation_auc"]) for r in results],
            "fraction double, n_train bigint, train_auc double, validation_auc double")
    finally:
        p.release()


def train_gbt(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
              iterations: list[int] | None = None) -> DataFrame:
    """Boosted trees over the iteration grid, compared by weighted F1."""
    p = prepare(spark, tables_dir, n_bins)
    try:
        rows, logs = [], []
        for it in iterations or GBT_ITERATIONS:
            fitted = m.gbt(it).fit(p.train)
            train_f1, validation_f1 = _f1_pair(fitted, p.train, p.validation)
            path = m.save_pipeline(p.pipeline(fitted), p.workspace.models, f"gbt{it}")
            rows.append((int(it), p.n_train, train_f1, validation_f1))
            logs.append({"run_id": p.run_id, "model": "gbt", "n_train": p.n_train, "metric": "f1",
                         "train_value": train_f1, "validation_value": validation_f1,
                         "params": m.sorted_params({"maxIter": it, "seed": m.GBT_SEED}),
                         "model_path": path})
        _log(spark, p, logs)
        return spark.createDataFrame(
            rows, "max_iter int, n_train bigint, train_f1 double, validation_f1 double")
    finally:
        p.release()


def mlp_layers(hidden: list[int], n_bins: int = N_BINS) -> list[int]:
    return [n_bins, *hidden, 2]


def train_mlp(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
              hidden_layers: list[list[int]] | None = None) -> DataFrame:
    """Perceptrons over the hidden-layer grid, compared by weighted F1."""
    p = prepare(spark, tables_dir, n_bins)
    try:
        def one(hidden):
            layers = mlp_layers(hidden, n_bins)
            fitted = m.mlp(layers).fit(p.train)
            train_f1, validation_f1 = _f1_pair(fitted, p.train, p.validation)
            path = m.save_pipeline(p.pipeline(fitted), p.workspace.models, "mlp")
            return layers, train_f1, validation_f1, path

        with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
            results = list(pool.map(one, hidden_layers or MLP_HIDDEN_LAYERS))
        _log(spark, p, [
            {"run_id": p.run_id, "model": "mlp", "n_train": p.n_train, "metric": "f1",
             "train_value": t, "validation_value": v, "model_path": path,
             "params": m.sorted_params({"layers": ",".join(map(str, layers)),
                                        "maxIter": m.MLP_MAX_ITER, "seed": m.MLP_SEED})}
            for layers, t, v, path in results])
        return spark.createDataFrame(
            [(",".join(map(str, layers)), p.n_train, t, v) for layers, t, v, _ in results],
            "layers string, n_train bigint, train_f1 double, validation_f1 double")
    finally:
        p.release()


def _fit_kinds(p: Prepared, n_bins: int) -> list[dict]:
    """The three classifier kinds fitted on one split, with their validation AUC and F1."""
    candidates = {
        "logistic": (m.logistic(), {"elasticNetParam": 0.0, "maxIter": 3000, "regParam": 0.0001}),
        "gbt": (m.gbt(30), {"maxIter": 30, "seed": m.GBT_SEED}),
        "mlp": (m.mlp(mlp_layers([100], n_bins)),
                {"layers": f"{n_bins},100,2", "maxIter": m.MLP_MAX_ITER, "seed": m.MLP_SEED}),
    }

    def one(item):
        name, (estimator, params) = item
        fitted = estimator.fit(p.train)
        scored = fitted.transform(p.validation)
        return {"model": name, "fitted": fitted, "params": params,
                "auc": m.area_under_roc(scored), "f1": m.weighted_f1(scored)}

    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        return list(pool.map(one, candidates.items()))


def model_comparison(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Logistic, boosted trees and perceptron on one split, by validation AUC and F1."""
    p = prepare(spark, tables_dir, n_bins)
    try:
        results = _fit_kinds(p, n_bins)
        _log(spark, p, [
            {"run_id": p.run_id, "model": r["model"], "n_train": p.n_train, "metric": "areaUnderROC",
             "validation_value": r["auc"], "params": m.sorted_params(r["params"]),
             "model_path": m.save_pipeline(p.pipeline(r["fitted"]), p.workspace.models, r["model"]),
             "extra_metrics": {"validation_f1": r["f1"]}}
            for r in results])
        return spark.createDataFrame(
            [(r["model"], p.n_train, p.n_validation, r["auc"], r["f1"]) for r in results],
            "model string, n_train bigint, n_validation bigint, validation_auc double, "
            "validation_f1 double")
    finally:
        p.release()


# Saved models that passed ``release_model``.
RELEASED_MODEL = "released-model"


def best_kind(results: list[dict]) -> dict:
    """The result with the greatest AUC, then F1, then the first one; a missing measure counts as least."""
    return max(results, key=lambda r: tuple(-1.0 if r[k] is None else r[k] for k in ("auc", "f1")))


def release_model(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Choose the best classifier kind on the validation part, judge it once on the test part, and save it
    for live use (see ``live_model_path``).

    One row with its errors on the test examples, or none if the training part lacks a class.
    """
    schema = ("model string, validation_auc double, n_ad bigint, n_game bigint, missed_ads bigint, "
              "false_ads bigint, test_auc double")
    examples = split_examples(training_text.training_examples(spark, tables_dir, n_bins))
    if not m.has_both_classes(examples.where(F.col("part") == "train")):
        return spark.createDataFrame([], schema)
    p = scale_parts(examples, source_workspace(spark, tables_dir))
    try:
        best = best_kind(_fit_kinds(p, n_bins))
        scored = best["fitted"].transform(p.test)
        counts = scored.agg(*[F.count_if(F.expr(c)).alias(name) for name, c in {
            "n_ad": "label = 1", "n_game": "label = 0", "missed_ads": "label = 1 and prediction = 0",
            "false_ads": "label = 0 and prediction = 1"}.items()]).first()
        test_auc = m.area_under_roc(scored)
        path = m.save_pipeline(p.pipeline(best["fitted"]), p.workspace.models, RELEASED_MODEL)
        _log(spark, p, [{"run_id": p.run_id, "model": best["model"], "n_train": p.n_train, "metric": "areaUnderROC",
                         "validation_value": best["auc"], "params": m.sorted_params(best["params"]), "model_path": path,
                         "extra_metrics": {"test_auc": test_auc, **{k: float(v) for k, v in counts.asDict().items()}}}])
        return spark.createDataFrame([(best["model"], best["auc"], *counts, test_auc)], schema)
    finally:
        p.release()


SUSPECT_GROUPS = 5


def suspect_labels(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Per training clip, the share of its examples that models which never heard it put in the other class.

    Clips are dealt into groups by a hash of their name, and each group is judged by a model of the
    others. The doubt is null where these lack a class.
    """
    clip = paths.strip_suffix(F.col("file_name"), "_freqs-labeled.txt")
    examples = m.with_features(training_text.training_examples(spark, tables_dir, n_bins)).select(
        clip.alias("clip_id"), (ex.split_bucket(clip) % SUSPECT_GROUPS).alias("group"), "label", m.FEATURES).checkpoint()

    def judged(group: int) -> DataFrame:
        own, others = examples.where(F.col("group") == group), examples.where(F.col("group") != group)
        if not m.has_both_classes(others):
            return own.select("clip_id", "label", F.lit(None).cast("double").alias("wrong"))
        scaler_model = m.scaler().fit(others)
        fitted = m.logistic().fit(scaler_model.transform(others))
        return fitted.transform(scaler_model.transform(own)).select(
            "clip_id", "label", (F.col("prediction") != F.col("label")).cast("double").alias("wrong"))

    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        rows = reduce(DataFrame.unionByName, pool.map(judged, range(SUSPECT_GROUPS)))
    return rows.groupBy("clip_id").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("n_frames"), F.avg("wrong").alias("doubt"))


def cross_channel_errors(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Errors on each channel's examples by a model of all other channels.

    The channel is the sample id up to its first ``_``. One model is fitted per channel, so the
    number of channels bounds the driver's list; examples stay distributed. Errors are null
    where the other channels lack a class.
    """
    examples = m.with_features(training_text.training_set(spark, tables_dir, n_bins)).select(
        F.substring_index("sample_id", "_", 1).alias("channel"), "label", m.FEATURES).checkpoint()
    channels = examples.groupBy("channel").agg(F.count_if(F.col("label") == 1.0).alias("n_ad"),
                                               F.count_if(F.col("label") == 0.0).alias("n_game")).collect()
    all_ads, all_games = sum(c.n_ad for c in channels), sum(c.n_game for c in channels)

    def one(c):
        n_ad, n_game = all_ads - c.n_ad, all_games - c.n_game
        if not (n_ad and n_game):
            return c.channel, n_ad + n_game, c.n_ad, c.n_game, None, None
        others = examples.where(F.col("channel") != c.channel)
        scaler_model = m.scaler().fit(others)
        fitted = m.logistic().fit(scaler_model.transform(others))
        own = fitted.transform(scaler_model.transform(examples.where(F.col("channel") == c.channel)))
        wrong = own.agg(F.count_if(F.expr("label = 1 and prediction = 0")).alias("ads"),
                        F.count_if(F.expr("label = 0 and prediction = 1")).alias("games")).first()
        return c.channel, n_ad + n_game, c.n_ad, c.n_game, wrong.ads, wrong.games

    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        rows = list(pool.map(one, channels))
    run_id = uuid.uuid4().hex
    m.append_metrics(spark, source_workspace(spark, tables_dir).metrics, [
        {"run_id": run_id, "model": "logistic", "n_train": n_train, "metric": "errorRate",
         "validation_value": (missed + false) / (n_ad + n_game),
         "params": m.sorted_params({**m.LOGISTIC_DEFAULTS, "heldOutChannel": channel})}
        for channel, n_train, n_ad, n_game, missed, false in rows if missed is not None])
    return spark.createDataFrame(rows, "channel string, n_train bigint, n_ad bigint, n_game bigint, "
                                       "missed_ads bigint, false_ads bigint")


def scale_features(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Every example of every part scaled by the deviations of the training part.

    The fitted scaler is saved in the workspace so that scoring scales the same way.
    """
    examples = m.with_features(training_text.with_split(
        training_text.training_set(spark, tables_dir, n_bins))).checkpoint()
    fitted = m.scaler().fit(examples.where(F.col("part") == "train"))
    fitted.write().save(source_workspace(spark, tables_dir).path("scaler", m.timestamped_name("scaler")))
    return fitted.transform(examples).select(
        "sample_id", "part", "label", vector_to_array(F.col(m.SCALED)).alias("scaled"))


def metrics_log(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """The training metrics log of models trained on these tables (trains the ad model first
    when nothing has been logged yet), newest entries first."""
    ws = source_workspace(spark, tables_dir)
    if not exists(spark, ws.metrics):
        train_ad_model(spark, tables_dir, n_bins).collect()
    return spark.read.schema(m.METRICS_SCHEMA).parquet(ws.metrics).orderBy(F.desc("logged_at"))


# ----------------------------------------------------------------------------- applying models

def ad_model_path(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> str:
    """Path of the newest model of ``train_ad_model`` on these tables; trains one if none."""
    ws = source_workspace(spark, tables_dir)
    path = m.latest_model_path(spark, ws.models, AD_MODEL)
    if path is None:
        train_ad_model(spark, tables_dir, n_bins).collect()
        path = m.latest_model_path(spark, ws.models, AD_MODEL)
    return path


def live_model_path(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> str:
    """Path of the model for a live run: the one released last, or else that of ``train_ad_model``."""
    released = m.latest_model_path(spark, source_workspace(spark, tables_dir).models, RELEASED_MODEL)
    return released or ad_model_path(spark, tables_dir, n_bins)


def score_vectors(model: PipelineModel, df: DataFrame, values: str = "intensities") -> DataFrame:
    """Apply a saved scaler-and-classifier to an array column: prediction and P(ad)."""
    scored = model.transform(m.with_features(df, values))
    keep = [c for c in df.columns if c != values]
    return scored.select(*keep, "prediction", m.ad_probability(scored).alias("probability"))


def batch_score_frames(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                       model_path: str | None = None) -> DataFrame:
    """Score every complete captured frame with the saved ad model."""
    model = m.load_pipeline(model_path or ad_model_path(spark, tables_dir, n_bins))
    frames = capture.frame_by_marker(spark, tables_dir, n_bins).select(
        "frame_id", "stream_id", "ts", "intensities")
    return score_vectors(model, frames)


def clip_decisions(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                   threshold: float = decisions.MUTE_THRESHOLD,
                   model_path: str | None = None) -> DataFrame:
    """Replay the mute vote over every labelled training clip with the saved model."""
    votes = clip_votes(training_text.training_examples(spark, tables_dir, n_bins),
                       model_path or ad_model_path(spark, tables_dir, n_bins))
    return votes.select("clip_id", "label", "n_frames", "ad_ratio",
                        decisions.threshold_action(F.col("ad_ratio"), threshold).alias("action"))


def clip_votes(examples: DataFrame, model_path: str) -> DataFrame:
    """Per clip of the examples: label, frames and the share of them predicted ad."""
    model = m.load_pipeline(model_path)
    clip = paths.strip_suffix(F.col("file_name"), "_freqs-labeled.txt")
    scored = score_vectors(model, examples.select(clip.alias("clip_id"), "label", "intensities"))
    return scored.groupBy("clip_id").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("n_frames"),
        decisions.safe_ratio(F.sum("prediction"), F.count(F.lit(1))).alias("ad_ratio"))


def mute_threshold_errors(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS,
                          model_path: str | None = None) -> DataFrame:
    """Ads left audible and games muted at each threshold 0.0, 0.1 .. 1.0.

    Only examples that the model wasn't trained on vote; clips without any are left out.
    """
    unseen = training_text.with_split(training_text.training_examples(spark, tables_dir, n_bins)).where("part <> 'train'")
    ad, muted = F.col("label") == 1.0, lambda t: F.col("ad_ratio") >= F.lit(t)
    errors = clip_votes(unseen, model_path or ad_model_path(spark, tables_dir, n_bins)).agg(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.count_if(ad).alias("n_ad"), F.count_if(~ad).alias("n_game"),
                 F.count_if(ad & ~muted(t)).alias("missed_ads"), F.count_if(~ad & muted(t)).alias("false_mutes"))
        for t in (k / 10 for k in range(11))]).alias("rows"))
    return errors.select(F.inline("rows"))


def model_roundtrip(spark: SparkSession, tables_dir: str, n_bins: int = N_BINS) -> DataFrame:
    """Save a trained scaler and classifier together, load them back, and score with both.

    One row per training or validation example with the in-memory and reloaded predictions
    and probabilities; ``same`` is true when they agree.
    """
    p = prepare(spark, tables_dir, n_bins)
    try:
        fitted = p.pipeline(m.logistic().fit(p.train))
        path = m.save_pipeline(fitted, p.workspace.models, "logistic")
        loaded = m.load_pipeline(path)
        examples = p.train.unionByName(p.validation).select("sample_id", "part", "label", m.FEATURES)
        before = fitted.transform(examples)
        before = before.select("sample_id", "part", "label", "prediction",
                               m.ad_probability(before).alias("probability"))
        after = loaded.transform(examples)
        after = after.select("sample_id", F.col("prediction").alias("loaded_prediction"),
                             m.ad_probability(after).alias("loaded_probability"))
        out = before.join(after, "sample_id").withColumn(
            "same", (F.col("prediction") == F.col("loaded_prediction"))
            & (F.abs(F.col("probability") - F.col("loaded_probability")) < 1e-12))
        # Materialise before the cached examples are released.
        return out.withColumn("model_path", F.lit(path)).checkpoint()
    finally:
        p.release()


# Jobs of this module that take (spark, tables_dir) and return a DataFrame.
JOBS = (
    "scale_features",
    "train_ad_model",
    "logistic_grid",
    "regularization_sweep",
    "learning_curve",
    "train_gbt",
    "train_mlp",
    "model_comparison",
    "release_model",
    "suspect_labels",
    "cross_channel_errors",
    "mute_threshold_errors",
    "model_roundtrip",
    "batch_score_frames",
    "clip_decisions",
    "metrics_log",
)
