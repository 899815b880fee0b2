"""DuckDB SQL equivalents of the queries in ``publishing``."""

from ledgerloom.queries.shared_sql import json_or_null, json_string

MANIFEST = f"""tries AS (
    SELECT *, row_number() OVER artifact AS n_attempts, count(*) OVER whole AS n_stored,
        first(provider) OVER artifact AS first_provider, {json_or_null("body")} AS reply,
        http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599 AS is_transient
    FROM (SELECT DISTINCT * FROM upload_replies)
    WINDOW whole AS (PARTITION BY run_id, artifact_kind),
        artifact AS (PARTITION BY run_id, artifact_kind ORDER BY attempt)),
uploads AS (
    SELECT *, CASE WHEN http_status BETWEEN 200 AND 299 THEN nullif(CASE first_provider
        WHEN 'pinner' THEN {json_string("reply", ".IpfsHash")}
        WHEN 'bucket' THEN coalesce(
            nullif({json_string("reply", ".cid")}, ''), {json_string("reply", ".value.cid")})
        ELSE {json_string("reply", ".Hash")} END, '') END AS cid
    FROM tries
    WHERE first_provider <> 'pinner' OR NOT is_transient OR n_attempts IN (3, n_stored)
    QUALIFY row_number() OVER (PARTITION BY run_id, artifact_kind ORDER BY attempt) = 1),
manifest AS (
    SELECT run_id, max(cid) FILTER (artifact_kind = 'image') AS image_cid,
        max(cid) FILTER (artifact_kind = 'data') AS data_cid,
        if(image_cid IS NULL, NULL, max(cid) FILTER (artifact_kind = 'metadata')) AS metadata_cid,
        coalesce(metadata_cid, data_cid) AS primary_cid
    FROM uploads GROUP BY run_id)"""

UPLOAD_OUTCOMES = f"""WITH {MANIFEST}
SELECT run_id, artifact_kind, first_provider AS provider, n_attempts,
    CASE WHEN cid IS NOT NULL THEN 'pinned' WHEN http_status BETWEEN 200 AND 299 THEN 'no_cid'
        WHEN is_transient THEN 'unavailable' ELSE 'refused' END AS outcome,
    cid
FROM uploads"""

ARTIFACT_MANIFEST = f"WITH {MANIFEST} SELECT * FROM manifest"
