WITH files AS (
    SELECT store_fname, octet_length(content) AS n_bytes, to_base64(content) AS whole FROM filestore
),
numbered AS (
    SELECT *, unnest(range(greatest((n_bytes + 57 * 1024 - 1) // (57 * 1024), 1))) AS piece FROM files
),
pieces AS (
    SELECT store_fname, n_bytes, piece, substring(whole, piece * 76 * 1024 + 1, 76 * 1024) AS flat FROM numbered
)
SELECT *, regexp_replace(flat, '(.{1,76})', '\1' || chr(10), 'g') AS mime FROM pieces
