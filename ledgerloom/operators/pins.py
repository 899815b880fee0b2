"""Audit the pinned objects served by the content store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.content_ids import RAW_BLOCK_PREFIX, digest_to_cid, uri_to_cid
from ledgerloom.functions.text import nonblank_line_count, decode_utf8
from ledgerloom.operators import registry
from ledgerloom.operators.artifacts import COUNT_TRAIT, DATA_TRAIT
from ledgerloom.operators.costly import once
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.traversal import compute_min_hops
from ledgerloom.workspace import checkpoint_eagerly, spooled

PREVIEW_LENGTH = 500
_METADATA_STRING_FIELDS = ("name", "description", "image")


def with_is_stored(rows: DataFrame, pins: DataFrame, cid: Column) -> DataFrame:
    """Add ``is_stored``: whether ``cid`` exactly matches the CID of a pin."""
    stored_cids = pins.select(
        F.col("cid").alias("_cid"), F.lit(True).alias("is_stored")
    )
    joined = lookup(rows.withColumn("_cid", cid), stored_cids, ["_cid"])
    return joined.fillna(False, ["is_stored"]).drop("_cid")


def with_preview(pins: DataFrame, length: int = PREVIEW_LENGTH) -> DataFrame:
    """Add ``preview``: the content truncated to ``length`` characters, or null if not UTF-8."""
    text = F.col("preview")
    truncated = F.concat(F.substring(text, 1, length), F.lit("..."))
    decoded = pins.withColumn("preview", decode_utf8(F.col("content")))
    return decoded.withColumn(
        "preview", F.when(F.length(text) > length, truncated).otherwise(text)
    )


def integrity(pins: DataFrame, preview_length: int = PREVIEW_LENGTH) -> DataFrame:
    """Verify each pin's content hash against its CID; include its size, copy count and preview."""
    hashed_pins = checkpoint_eagerly(
        with_preview(pins, preview_length).select(
            "cid",
            F.sha2("content", 256).alias("digest"),
            F.octet_length("content").cast("bigint").alias("n_bytes"),
            "preview",
        )
    )
    copy_counts = hashed_pins.groupBy("digest").agg(F.count("*").alias("n_copies"))
    status = (
        F.when(~F.col("cid").startswith(RAW_BLOCK_PREFIX), "uncheckable")
        .when(F.col("cid") == digest_to_cid(F.col("digest")), "intact")
        .otherwise("corrupt")
    )
    return lookup(hashed_pins, copy_counts, ["digest"]).select(
        "cid", status.alias("integrity"), "n_bytes", "n_copies", "preview"
    )


def documents(pins: DataFrame) -> DataFrame:
    """Parse the pins that are JSON objects as token metadata. Missing fields are null."""

    def parse_trait(element: Column) -> Column:
        return strict_json.as_object(
            element, {"trait_type": "trait_type", "value": "value"}
        )

    keys = {name: name for name in (*_METADATA_STRING_FIELDS, "attributes")}
    document = strict_json.parse_object(decode_utf8(F.col("content")), keys)
    string_columns = {
        name: strict_json.as_string(F.col(name)) for name in _METADATA_STRING_FIELDS
    }
    return (
        pins.select("cid", once(document).alias("document"))
        .where(F.isnotnull("document"))
        .select("cid", "document.*")
        .withColumns(string_columns)
        .withColumn(
            "attributes",
            F.transform(strict_json.as_list(F.col("attributes")), parse_trait),
        )
    )


def _trait_values(trait_type: str) -> Column:
    matching = F.filter(
        "attributes",
        lambda trait: strict_json.as_string(trait["trait_type"]) == trait_type,
    )
    return matching["value"]


def validate_token_metadata(mint_log: DataFrame, pins: DataFrame) -> DataFrame:
    """Validate the metadata, image and data of each existing token with stored content.

    Documents are validated before the join to tokens, so a document shared by many tokens
    is parsed only once.
    """
    claimed_count = strict_json.as_number_text(F.get(_trait_values(COUNT_TRAIT), 0))
    metadata = documents(pins).select(
        "cid",
        "image",
        F.isnotnull(F.concat(*_METADATA_STRING_FIELDS)).alias("has_strings"),
        F.isnotnull("attributes").alias("has_attributes"),
        claimed_count.try_cast("bigint").alias("claimed_count"),
        strict_json.as_string(F.get(_trait_values(DATA_TRAIT), 0)).alias("data_cid"),
    )
    line_counts = pins.select(
        F.col("cid").alias("data_cid"),
        nonblank_line_count(F.decode("content", "ISO-8859-1")).alias("actual_count"),
    )
    status = (
        F.when(~F.col("is_stored"), "image_missing")
        .when(F.isnull("actual_count"), "data_missing")
        .when(F.col("claimed_count") == F.col("actual_count"), "ok")
        .otherwise("count_differs")
    )
    validation_results = (
        metadata.where("has_strings AND has_attributes")
        .transform(lookup, line_counts, ["data_cid"])
        .transform(with_is_stored, pins, uri_to_cid(F.col("image")))
        .select("cid", status.alias("verdict"), "claimed_count", "actual_count")
    )
    pin_results = (
        pins.select("cid")
        .join(validation_results, "cid", "left")
        .fillna("not_metadata", ["verdict"])
    )
    tokens = registry.tokens(mint_log).where("token_exists")
    tokens = tokens.select(
        *registry.TOKEN_KEY, uri_to_cid(F.col("token_uri")).alias("cid")
    )
    return lookup(tokens, pin_results, ["cid"], "inner").drop("cid")


def compute_pin_reachability(pins: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Compute each pin's ``depth``: the fewest metadata hops from an existing token's URI, or null."""
    roots = registry.normalize_mint_log(mint_log).where(registry.has_owner())
    roots = roots.select(uri_to_cid(F.col("token_uri")).alias("node")).dropna()
    targets = F.array_append(
        F.coalesce(
            F.transform(_trait_values(DATA_TRAIT), strict_json.as_string), F.array()
        ),
        uri_to_cid(F.col("image")),
    )
    edges = documents(pins).select(
        F.col("cid").alias("node"), F.explode(targets).alias("target")
    )
    depths = compute_min_hops(roots, spooled(edges.dropna())).toDF("cid", "depth")
    sizes = pins.select(
        "cid", F.octet_length("content").cast("bigint").alias("n_bytes")
    )
    return sizes.join(depths, "cid", "left").select(
        "cid", F.isnotnull("depth").alias("is_needed"), "depth", "n_bytes"
    )
