"""Pseudonymize personal data (PII) with surrogates that keep the text reading naturally."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_rows_to_struct, strings
from ledgerloom.llm.documents import (
    row_key,
    clean_text,
    pack_row,
    unpack_row_with_results,
)
from ledgerloom.llm.entities import (
    NAME_KIND,
    NAME_ROLES,
    Mention,
    find_entities,
    add_name_mentions,
)
from ledgerloom.llm.surrogates import (
    SYNTHETIC_ATTEMPTS,
    generate_surrogate,
    match_formatting,
)
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import first_per_key, lookup
from ledgerloom.workspace import spooled

_ENTITY_KEYS = ["value", "kind"]
_SURROGATE_KEYS = ["surrogate", "kind"]
_DETECTED_ENTITIES_SCHEMA = """
    mentions ARRAY<STRUCT<start: INT, end: INT, kind: STRING, value: STRING>>,
    names ARRAY<STRUCT<value: STRING, role: STRING>>,
    pairs ARRAY<STRUCT<given: STRING, surname: STRING>>
"""
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, kind: STRING>>"


def replace_personal_data(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, recording each span and kind in ``replaced``.

    Detects names, email, IP and hardware addresses, credentials, and phone, card, bank account and
    social security numbers. A person detected in any document is also searched for in all others.
    Each entity maps to one surrogate across the corpus, regardless of spelling. The surrogate
    preserves kind, format, script and checksum, and for names the gender seen in most documents.
    Distinct entities never share a surrogate. No surrogate equals a real entity in the corpus,
    unless the corpus contains a large fraction of a format's possible values. Output is
    deterministic for a given ``secret_key`` and corpus. Spans are end-exclusive code point offsets
    into the new text.

    Null texts and texts without PII are unchanged, and long texts are scanned in full. Every input
    row produces an output row regardless of its id, and empty input gives empty output. Other
    columns are preserved, except that an existing ``replaced`` column is overwritten.
    """
    detected = map_rows_to_struct(
        _detect_entities_batch, _DETECTED_ENTITIES_SCHEMA, text=clean_text()
    )
    detections = (
        spread(docs)
        .select(row_key(), detected.alias("found"))
        .select("row_key", "found.*")
    )
    detections = detections.where("size(mentions) + size(names) + size(pairs) > 0")
    detections = spooled(first_per_key(detections, ["row_key"], ["row_key"]))

    def explode_detections(column: str) -> DataFrame:
        return detections.select("row_key", F.inline(column))

    detected_names = explode_detections("names").withColumn("kind", F.lit(NAME_KIND))
    entities = (
        explode_detections("mentions")
        .select(*_ENTITY_KEYS, F.col("kind").alias("role"))
        .distinct()
    )
    surrogates = assign_surrogates(
        spooled(entities.unionByName(_most_common_roles(detected_names))), secret_key
    )
    names = (
        detected_names.drop("role")
        .unionByName(_match_known_names(explode_detections("pairs"), detected_names))
        .distinct()
    )
    edits = (
        explode_detections("mentions")
        .unionByName(names, allowMissingColumns=True)
        .transform(lookup, surrogates, _ENTITY_KEYS, "inner")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct(*Mention._fields, "surrogate")).alias("edits"))
    )

    docs_with_edits = lookup(docs.select(row_key(), pack_row()), edits, ["row_key"])
    has_edits = F.isnotnull("edits")
    inputs = {
        "text": F.when(has_edits, clean_text("row.text")),
        "edits": F.col("edits"),
    }
    edited = docs_with_edits.withColumn(
        "new",
        map_rows_to_struct(
            _apply_edits_batch, f"text STRING, replaced {_SPANS_TYPE}", **inputs
        ),
    )
    results = {
        "text": F.coalesce("new.text", "row.text"),
        "replaced": F.col("new.replaced"),
    }
    return unpack_row_with_results(edited, results)


def _most_common_roles(detected_names: DataFrame) -> DataFrame:
    """Return each name's most frequent role across documents, ranking unknown gender last."""
    role_counts = detected_names.groupBy(*_ENTITY_KEYS, "role").count()
    order = [F.col("role") == NAME_ROLES[None], F.desc("count"), "role"]
    return first_per_key(role_counts, _ENTITY_KEYS, order).drop("count")


def _match_known_names(pairs: DataFrame, detected_names: DataFrame) -> DataFrame:
    """Return names from word pairs that match a given name and a surname detected in the corpus."""
    for name_part, role_filter in (
        ("surname", "role = 'surname'"),
        ("given", "role != 'surname'"),
    ):
        known_names = (
            detected_names.where(role_filter)
            .select(F.col("value").alias(name_part))
            .distinct()
        )
        pairs = lookup(pairs, known_names, [name_part], "semi")
    exploded_names = F.explode(F.array("given", "surname")).alias("value")
    return pairs.select("row_key", exploded_names, F.lit(NAME_KIND).alias("kind"))


def assign_surrogates(entities: DataFrame, secret_key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` matching its ``role``.

    Every entity starts with its first candidate. If that collides with a real value or an assigned
    surrogate, or the entity loses a tie-break, it retries with more candidates each round. Names
    are never exhausted. A format can be, so after ``SYNTHETIC_ATTEMPTS`` its real values are also
    allowed, which guarantees enough surrogates.
    """

    def generate_candidates(batch: pa.RecordBatch) -> Columns:
        requests = zip(*map(strings, batch.columns), strict=True)
        return {
            "surrogate": [
                generate_surrogate(secret_key, *request) for request in requests
            ]
        }

    inputs = {name: F.col(name) for name in ("role", "value", "attempt")}
    candidate = map_rows_to_struct(generate_candidates, "surrogate STRING", **inputs)
    real_values = entities.select(
        F.col("value").alias("surrogate"), "kind", F.lit(True).alias("is_real")
    )
    allow_real = (F.col("attempt") >= SYNTHETIC_ATTEMPTS) & (F.col("kind") != NAME_KIND)
    pending = entities
    attempts = range(1)
    assigned = []
    while True:
        attempt = F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1])))
        available = (
            pending.withColumn("attempt", attempt)
            .withColumn("proposed", candidate)
            .select(*_ENTITY_KEYS, "attempt", "proposed.surrogate")
            .transform(lookup, real_values, _SURROGATE_KEYS)
            .where(F.isnull("is_real") | allow_real)
        )
        if assigned:
            available = lookup(
                available, reduce(DataFrame.union, assigned), _SURROGATE_KEYS, "anti"
            )
        accepted = first_per_key(
            first_per_key(available, _ENTITY_KEYS, ["attempt"]),
            _SURROGATE_KEYS,
            ["value"],
        )
        assigned.append(spooled(accepted.select("kind", "value", "surrogate")))
        pending = spooled(pending.join(assigned[-1], _ENTITY_KEYS, "anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        attempts = range(attempts.stop, max(2 * attempts.stop, SYNTHETIC_ATTEMPTS))


def _detect_entities_batch(batch: pa.RecordBatch) -> Columns:
    return find_entities(batch["text"])._asdict()


def _apply_edits_batch(batch: pa.RecordBatch) -> Columns:
    rows = zip(strings(batch["text"]), batch["edits"].to_pylist(), strict=True)
    edited = [
        _apply_edits(text, edits) if edits else (None, []) for text, edits in rows
    ]
    return dict(zip(("text", "replaced"), zip(*edited, strict=True), strict=True))


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    """Apply ``edits`` and return the new text with the spans of the replacements.

    Name edits have no offsets and apply to every occurrence of the name.
    """
    surrogates = {
        (edit["kind"], edit["value"]): edit.pop("surrogate") for edit in edits
    }
    mentions = [Mention(**edit) for edit in edits if edit["kind"] != NAME_KIND]
    names = {value for kind, value in surrogates if kind == NAME_KIND}
    segments, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in add_name_mentions(mentions, text, names):
        replacement = match_formatting(surrogates[kind, value], kind, text[start:end])
        segments += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*segments, text[cursor:]]), spans
