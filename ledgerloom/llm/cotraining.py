"""A semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, contiguous, map_slices, map_rows_to_struct
from ledgerloom.llm.documents import (
    clean_text,
    select_texts,
    pack_row,
    unpack_row_with_results,
)
from ledgerloom.llm.view_models import (
    Blend,
    ViewModel,
    compute_log_losses,
    compute_prior_log_odds,
    sigmoid,
)
from ledgerloom.llm.views import VIEW_TYPE, View, build_content_view, build_page_view
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import first_per_key, lookup
from ledgerloom.workspace import spooled

VIEWS = ("content", "page")

_FEATURES_SCHEMA = (
    f"doc_id BIGINT, text_hash BIGINT, content {VIEW_TYPE}, page {VIEW_TYPE}"
)
_HOLDOUT_MODULUS = 5
_OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters. The first two limit the training data collected to the driver.

    ``max_labelled``: labelled documents sampled per criterion; 20% are held out for calibration.
    ``lessons_per_round``: additional pseudo-labels each view provides to the other per round.
    ``confidence``: minimum predicted class probability required for a pseudo-label.
    ``attributes``: document metadata columns used by the page view.
    """

    max_labelled: int = 10_000
    lessons_per_round: int = 1_000
    rounds: int = 2
    confidence: float = 0.98
    attributes: Sequence[str] = ("source", "lang")


@dataclass(frozen=True)
class CriterionClassifier:
    """Calibrated per-view models for one criterion, and their calibrated blend.

    ``losses`` shows whether co-training helps. It holds the mean holdout log loss of each view and
    of the ``blend``, before pseudo-labelling and after each round. The holdout set is also used to
    fit the few calibration parameters, so these losses are slightly optimistic.
    """

    models: Mapping[str, ViewModel]
    blend: Blend
    pass_rate: float
    losses: Sequence[Mapping[str, float]]

    def score(self, views: Mapping[str, View]) -> np.ndarray:
        logits = np.column_stack(
            [self.models[name].log_odds(views[name]) for name in VIEWS]
        )
        return sigmoid(self.blend.log_odds(logits))


def classify(
    docs_df: DataFrame,
    labels_df: DataFrame,
    criteria: Mapping[str, Column],
    config: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``<criterion>_score`` column for each criterion and a ``kept`` flag to ``docs_df``.

    A criterion is a condition on ``labels_df`` (keyed by ``doc_id``) that good documents satisfy,
    and its score is the predicted probability of satisfying it. ``kept`` is true unless a score is
    below ``min_score``.

    Null text and attributes are treated as empty. Null labels and labels with no matching document
    are ignored; conflicting labels resolve to negative. A criterion missing either class gets null
    scores and rejects nothing. If both classes have fewer than five examples, there is no holdout
    set and scores are uncalibrated. Every row is scored regardless of id or length, and empty input
    yields empty output. Input columns are preserved unless they share a name with an output column.
    """
    classifiers = train(docs_df, labels_df, criteria, config)
    classifier_by_col = {
        f"{criterion}_score": classifiers.get(criterion) for criterion in criteria
    }

    def score_batch(batch: pa.RecordBatch) -> Columns:
        views = _build_views(batch)
        null_scores = pa.nulls(len(batch))
        return {
            name: clf.score(views) if clf else null_scores
            for name, clf in classifier_by_col.items()
        }

    schema = ", ".join(f"{name} DOUBLE" for name in classifier_by_col)
    scores_col = map_rows_to_struct(
        score_batch, schema, text=clean_text(), **_attribute_columns(config)
    )
    result_cols = {name: F.col("scores")[name] for name in classifier_by_col}
    meets_threshold = F.coalesce(
        F.array_min(F.array(*result_cols.values())) >= min_score, F.lit(True)
    )
    scored_df = spread(docs_df).select(pack_row(), scores_col.alias("scores"))
    return unpack_row_with_results(scored_df, result_cols | {"kept": meets_threshold})


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    criteria: Mapping[str, Column],
    config: CoTrainingConfig,
) -> dict[str, CriterionClassifier]:
    """Fit a model per view on the labelled data, then co-train them on the whole corpus.

    In each round, each view scores every unlabelled document. A random sample of its high-confidence
    predictions, stratified to match the labelled class distribution, becomes the other view's
    pseudo-labels. These are resampled every round so that early errors can be corrected. Samples
    are deduplicated by text.
    """
    features_df = _extract_features(docs_df, config)
    labelled_df = _join_labels(features_df, labels_df, criteria)
    labelled_sample = _collect_stratified_sample(
        labelled_df, ["criterion"], F.lit(config.max_labelled), features_df
    )
    trainable_criteria = [
        name
        for name in criteria
        if len(labelled_sample.of(name)["passes"].unique()) == 2
    ]
    classifiers = {
        name: _fit_classifier(name, labelled_sample) for name in trainable_criteria
    }

    for round_index in range(config.rounds if classifiers else 0):
        pseudo_labels_df = _generate_pseudo_labels(
            features_df, classifiers, labelled_sample, config.confidence
        )
        quota = F.col("share") * (round_index + 1) * config.lessons_per_round
        pseudo_sample = _collect_stratified_sample(
            pseudo_labels_df,
            ["criterion", "pupil", "passes", "share"],
            quota,
            features_df,
        )
        classifiers = {
            name: _fit_classifier(
                name, labelled_sample, pseudo_sample, classifiers[name].losses
            )
            for name in trainable_criteria
        }
    return classifiers


class _TrainingSample(NamedTuple):
    """Collected ``labels`` and the corresponding feature ``views``, keyed by ``row_id``."""

    labels: pa.Table
    views: pa.Table

    def of(self, criterion: str) -> pa.Table:
        return self.labels.filter(pc.field("criterion") == criterion)

    def view(self, name: str, labels: pa.Table) -> pa.Array:
        indices = pc.index_in(labels["row_id"], self.views["row_id"])
        return contiguous(self.views[name].take(indices))


def _attribute_columns(config: CoTrainingConfig) -> dict[str, Column]:
    return {
        f"attribute_{i}": clean_text(name) for i, name in enumerate(config.attributes)
    }


def _build_views(batch: pa.RecordBatch) -> dict[str, View]:
    attributes = [
        batch[name] for name in batch.column_names if name.startswith("attribute_")
    ]
    return {
        "content": build_content_view(batch["text"]),
        "page": build_page_view(batch["text"], attributes),
    }


def _extract_features(docs_df: DataFrame, config: CoTrainingConfig) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        views = {name: view.to_arrow() for name, view in _build_views(batch).items()}
        return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **views}

    attribute_cols = (
        column.alias(name) for name, column in _attribute_columns(config).items()
    )
    texts_df = select_texts(spread(docs_df), *attribute_cols).withColumn(
        "text_hash", F.xxhash64("text")
    )
    features_df = map_slices(texts_df, featurize_batch, _FEATURES_SCHEMA)
    return spooled(features_df.withColumn("row_id", F.monotonically_increasing_id()))


def _join_labels(
    features_df: DataFrame, labels_df: DataFrame, criteria: Mapping[str, Column]
) -> DataFrame:
    criteria_map = F.create_map(
        *(c for name, condition in criteria.items() for c in (F.lit(name), condition))
    )
    doc_labels_df = (
        labels_df.select("doc_id", F.explode(criteria_map).alias("criterion", "passes"))
        .dropna()
        .groupBy("doc_id", "criterion")
        .agg(F.bool_and("passes").alias("passes"))
    )
    return lookup(features_df.drop(*VIEWS), doc_labels_df, ["doc_id"], "inner")


def _generate_pseudo_labels(
    features_df: DataFrame,
    classifiers: Mapping[str, CriterionClassifier],
    labelled_sample: _TrainingSample,
    min_confidence: float,
) -> DataFrame:
    """Return confident pseudo-labels with their target view (``pupil``) and class prior (``share``)."""
    labelled_hashes = {
        name: labelled_sample.of(name)["text_hash"].to_numpy() for name in classifiers
    }
    criterion_views = [
        (name, *pair) for name in classifiers for pair in (VIEWS, VIEWS[::-1])
    ]

    def predict_per_view(batch: pa.RecordBatch) -> Columns:
        views = {name: View.from_arrow(batch[name]) for name in VIEWS}
        columns = {name: batch[name] for name in ("row_id", "text_hash", "doc_id")}
        for i, (criterion, source_view, _) in enumerate(criterion_views):
            probs = sigmoid(
                classifiers[criterion].models[source_view].log_odds(views[source_view])
            )
            is_labelled = np.isin(batch["text_hash"], labelled_hashes[criterion])
            is_low_confidence = np.maximum(probs, 1 - probs) < min_confidence
            columns[f"label_{i}"] = pa.array(
                probs > 0.5, mask=is_labelled | is_low_confidence
            )
        return columns

    def build_label_struct(index: int, criterion: str, target_view: str) -> Column:
        label_col = F.col(f"label_{index}")
        pass_rate = classifiers[criterion].pass_rate
        return F.struct(
            F.lit(criterion).alias("criterion"),
            F.lit(target_view).alias("pupil"),
            label_col.alias("passes"),
            F.when(label_col, pass_rate).otherwise(1 - pass_rate).alias("share"),
        )

    label_fields = ", ".join(f"label_{i} BOOLEAN" for i in range(len(criterion_views)))
    schema = f"row_id BIGINT, text_hash BIGINT, doc_id BIGINT, {label_fields}"
    label_structs = F.array(
        *(
            build_label_struct(i, name, target_view)
            for i, (name, _, target_view) in enumerate(criterion_views)
        )
    )
    predictions_df = map_slices(features_df, predict_per_view, schema)
    return predictions_df.select(
        "row_id", "text_hash", "doc_id", F.inline(label_structs)
    ).dropna(subset="passes")


def _collect_stratified_sample(
    labels_df: DataFrame,
    strata_cols: Sequence[str],
    quota: Column,
    features_df: DataFrame,
) -> _TrainingSample:
    """Collect up to ``quota`` distinct texts with the lowest hashes from each of a few strata.

    An approximate distinct count gives a hash cutoff, so only slightly more than ``quota`` texts
    per stratum are shuffled and collected.
    """
    labels_df = spooled(labels_df)
    counts_df = labels_df.groupBy(*strata_cols).agg(
        F.approx_count_distinct("text_hash").alias("n_texts")
    )
    expected_rank = (F.col("text_hash") / 2.0**64 + 0.5) * F.col("n_texts")
    candidates_df = labels_df.join(F.broadcast(counts_df), list(strata_cols)).where(
        expected_rank <= _OVERSAMPLING_FACTOR * quota
    )
    deduplicated_df = first_per_key(
        candidates_df, [*strata_cols, "text_hash"], ["passes", "doc_id"]
    )
    sample = deduplicated_df.withColumn("quota", quota).toArrow().sort_by("text_hash")
    ranks = (
        sample.select(strata_cols)
        .to_pandas()
        .groupby(list(strata_cols))
        .cumcount()
        .to_numpy()
    )
    sample = sample.filter(ranks + 1 <= sample["quota"].to_numpy())

    row_ids_df = labels_df.sparkSession.createDataFrame(
        pa.table({"row_id": sample["row_id"].unique()})
    )
    views_df = features_df.select("row_id", *VIEWS).join(
        F.broadcast(row_ids_df), "row_id"
    )
    return _TrainingSample(sample, views_df.toArrow().combine_chunks())


def _fit_classifier(
    criterion: str,
    labelled_sample: _TrainingSample,
    pseudo_sample: _TrainingSample | None = None,
    losses: Sequence[Mapping[str, float]] = (),
) -> CriterionClassifier:
    """Fit each view on labels and pseudo-labels, then calibrate and blend on the holdout set."""
    criterion_labels = labelled_sample.of(criterion)
    y = criterion_labels["passes"].to_numpy()
    rank_in_class = np.where(y, np.cumsum(y), np.cumsum(~y))
    is_holdout = rank_in_class % _HOLDOUT_MODULUS == 0
    y_holdout, models = y[is_holdout], {}
    logits = dict.fromkeys(VIEWS, np.zeros(0))
    for name in VIEWS:
        sources = [(labelled_sample, criterion_labels.filter(~is_holdout))]
        if pseudo_sample:
            sources.append(
                (
                    pseudo_sample,
                    pseudo_sample.of(criterion).filter(pc.field("pupil") == name),
                )
            )
        x_train = pa.concat_arrays(
            [sample.view(name, labels) for sample, labels in sources]
        )
        y_train = np.concatenate([labels["passes"].to_numpy() for _, labels in sources])
        models[name] = ViewModel.fit(View.from_arrow(x_train), y_train)
        if len(y_holdout):
            x_holdout = View.from_arrow(
                labelled_sample.view(name, criterion_labels.filter(is_holdout))
            )
            models[name] = models[name].calibrated(x_holdout, y_holdout)
            logits[name] = models[name].log_odds(x_holdout)

    stacked_logits = np.column_stack(list(logits.values()))
    blend = Blend.fit(stacked_logits, y_holdout)
    if len(y_holdout):
        logits["blend"] = blend.log_odds(stacked_logits)
        round_losses = {
            name: float(compute_log_losses(log_odds, y_holdout).mean())
            for name, log_odds in logits.items()
        }
        losses = (*losses, round_losses)
    return CriterionClassifier(
        models, blend, float(sigmoid(compute_prior_log_odds(y))), losses
    )
