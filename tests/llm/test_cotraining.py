import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.cotraining import CoTrainingConfig, classify, train
from ledgerloom.llm.tables import CORPUS_SCHEMAS, label_criteria, read_corpus_table
from ledgerloom.llm.view_models import Blend, ViewModel, compute_log_losses, sigmoid
from ledgerloom.llm.views import build_content_view, build_page_view
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_texts,
    generate_text,
    words,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, CORPUS_SCHEMAS["labels"])


def build_views(pages):
    texts, sources = (pa.array(column) for column in zip(*pages, strict=True))
    return {
        "content": build_content_view(texts),
        "page": build_page_view(texts, [sources]),
    }


def reference_cotraining(pages, known_labels, config):
    """Compute scores and losses without Spark. ``pages`` must be distinct and in sampling order."""
    labelled = [page for page in pages if page in known_labels]
    classes = [
        [page for page in labelled if known_labels[page] == label]
        for label in (True, False)
    ]
    held_out = [page for members in classes for page in members[4::5]]
    examples = [(page, known_labels[page]) for page in labelled if page not in held_out]
    y_true = np.array([known_labels[page] for page in held_out])
    pass_rate = (sum(known_labels.values()) + 1) / (len(known_labels) + 2)
    pseudo_labels = {"content": [], "page": []}
    losses = []
    for round_no in range(1, config.rounds + 2):
        logits = {}
        for name, pseudo_examples in pseudo_labels.items():
            train_pages, labels = zip(*examples, *pseudo_examples, strict=True)
            model = ViewModel.fit(build_views(train_pages)[name], np.array(labels))
            model = model.calibrated(build_views(held_out)[name], y_true)
            logits[name] = model.log_odds(build_views(pages)[name])
        stacked_logits, held_out_idx = np.column_stack(list(logits.values())), list(
            map(pages.index, held_out)
        )
        logits["blend"] = Blend.fit(stacked_logits[held_out_idx], y_true).log_odds(
            stacked_logits
        )
        losses.append(
            {
                name: compute_log_losses(values[held_out_idx], y_true).mean()
                for name, values in logits.items()
            }
        )
        for teacher, student in (("content", "page"), ("page", "content")):
            pseudo_labels[student] = []
            for label, sign, class_prior in (
                (True, 1, pass_rate),
                (False, -1, 1 - pass_rate),
            ):
                confidences = zip(pages, sigmoid(sign * logits[teacher]), strict=True)
                confident_pages = [
                    p
                    for p, c in confidences
                    if c >= config.confidence and p not in known_labels
                ]
                quota = int(class_prior * round_no * config.lessons_per_round)
                pseudo_labels[student] += [
                    (page, label) for page in confident_pages[:quota]
                ]
    return sigmoid(logits["blend"]), losses


def test_matches_reference_cotraining(spark):
    """Use synthetic spam that either view alone sometimes misclassifies."""
    rng, rows, labels = random.Random(11), [], []
    for doc_id in range(1500):
        is_good = rng.random() < 0.6
        phrase = (
            ""
            if rng.random() < 0.2
            else "quite plain words" if is_good else "cheap pills now"
        )
        source = "forum" if rng.random() < 0.2 else "news" if is_good else "spam"
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(20, 60), 50)} {phrase}",
                "en",
                source,
            )
        )
        labels += [(doc_id, int(is_good), None)] * (doc_id < 500)
    docs_df = documents(spark, rows + [(n + 1500, *rest) for n, *rest in rows[::7]])
    config = CoTrainingConfig(
        lessons_per_round=301, confidence=0.9, attributes=["source"]
    )
    classifier = train(
        docs_df, create_labels_df(spark, labels), label_criteria(), config
    )["quality"]

    ordered_df = docs_df.select("text", "source").distinct().orderBy(F.xxhash64("text"))
    pages = list(map(tuple, ordered_df.collect()))
    known_labels = {(rows[n][1], rows[n][3]): bool(quality) for n, quality, _ in labels}
    scores, losses = reference_cotraining(pages, known_labels, config)
    assert classifier.score(build_views(pages)) == pytest.approx(scores, abs=1e-4)
    assert list(classifier.losses) == [pytest.approx(loss, abs=1e-4) for loss in losses]
    assert all(
        loss["blend"] < min(loss["content"], loss["page"]) for loss in classifier.losses
    )


def test_blend_combines_independent_signals_and_ignores_noise():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, [2.0, 1.0, 1.0], (20_000, 3))
    labels = rng.random(len(logits)) < sigmoid(logits @ [1, 1, 0] - 0.5)
    blend = Blend.fit(logits, labels)
    assert [*blend.weights, blend.bias] == pytest.approx([1, 1, 0, -0.5], abs=0.06)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_folder):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_folder, n) for n in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = classify(docs_df, labels_df.where(~is_held_out), label_criteria())
    is_clean = (F.col("quality") == 1) & (F.col("toxic") == 0)
    kept_flag = F.col("kept").cast("int")
    metrics_df = scored_df.join(labels_df.where(is_held_out), "doc_id").agg(
        F.avg(F.when(is_clean, kept_flag)).alias("clean_kept"),
        F.avg(F.when(F.col("quality") == 0, kept_flag)).alias("junk_kept"),
        F.avg(F.when(F.col("toxic") == 1, kept_flag)).alias("toxic_kept"),
        F.avg((F.col("quality_score") - F.col("quality")) ** 2).alias("brier"),
    )
    clean_keep_rate, junk_keep_rate, toxic_keep_rate, brier = metrics_df.first()
    assert (
        clean_keep_rate > 0.95
        and junk_keep_rate < 0.1
        and toxic_keep_rate < 0.5
        and brier < 0.02
    )


def test_content_view_learns_unseen_words_from_page_view_pseudo_labels(spark):
    """Use synthetic spam whose second phrase never appears in the spam site's labelled pages."""
    rng, rows = random.Random(10), []

    def add_documents(count, phrase, source):
        ids = range(len(rows), len(rows) + count)
        rows.extend(
            (n, f"{generate_text(rng, 40, 50)} {phrase}", "en", source) for n in ids
        )
        return ids

    labels = [(n, 1, None) for n in add_documents(200, "quite plain words", "news")]
    labels += [(n, 0, None) for n in add_documents(200, "cheap pills today", "spam")]
    add_documents(300, "lucky slots await", "spam")
    add_documents(300, "other plain prose", "news")
    clean_ids = add_documents(20, "other plain prose", "new")
    spam_ids = add_documents(20, "lucky slots await", "new")

    def compute_mean_scores(rounds):
        docs_df = documents(spark, rows)
        config = CoTrainingConfig(rounds=rounds)
        scored_df = classify(
            docs_df, create_labels_df(spark, labels), label_criteria(), config
        )
        scores = dict(collect_sorted_rows(scored_df, "doc_id", "quality_score"))
        return [sum(scores[n] for n in ids) / len(ids) for ids in (clean_ids, spam_ids)]

    (_, baseline_spam_score), (clean_score, spam_score) = compute_mean_scores(
        0
    ), compute_mean_scores(2)
    assert spam_score < 0.15 and baseline_spam_score > 0.35 and clean_score > 0.85


def test_edge_case_scores_are_independent_of_partitioning(spark, as_if_large):
    rows = make_edge_case_texts()
    labels = [(doc_id, int(len(words(text)) > 40), None) for doc_id, text in rows]
    labels_df = create_labels_df(
        spark, [*labels, (rows[0][0], 0, 0), (123_456, 1, 1), (rows[5][0], None, 0)]
    )
    docs_df = documents(spark, rows, clashing=True)
    config = CoTrainingConfig(max_labelled=100, rounds=1)
    scored_df = classify(docs_df, labels_df, label_criteria(), config)
    scored_rows = collect_sorted_rows(
        scored_df, "doc_id", "text", "quality_score", "civility_score"
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= quality <= 1 and civility is None for *_, quality, civility in scored_rows
    )
    assert_extra_columns_preserved(scored_df)
    rescored_df = classify(docs_df.repartition(7), labels_df, label_criteria(), config)
    assert_same_rows(
        collect_sorted_rows(
            rescored_df, "doc_id", "text", "quality_score", "civility_score"
        ),
        scored_rows,
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    labels_df = create_labels_df(spark, [(1, 1, 0), (2, 0, 1)])
    assert classify(docs_df.limit(0), labels_df, label_criteria()).collect() == []
    unlabelled_df = classify(docs_df, labels_df.limit(0), label_criteria())
    assert (
        collect_sorted_rows(unlabelled_df, "kept", "quality_score")
        == [(True, None)] * 2
    )
