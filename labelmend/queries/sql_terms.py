"""DuckDB CTEs and expressions shared by the queries' reference SQL.

They prioritize readability and correctness over speed, and share no code with the Spark jobs.
"""

from __future__ import annotations

WORDS_SQL = r"""list_filter(
    regexp_split_to_array(lower(coalesce(text, '')), '[\t\n -&(-/:-@\[-`{-~]'),
    lambda w: w <> '')"""

DISCREPANCY_SQL = (
    "CAST(coalesce(category <> prediction, false) AS INTEGER) AS discrepancy"
)

LOSS_SQL = "-ln(greatest(actual_probability, 1e-7))"

BASE_CTES = rf"""
WITH source AS (
    SELECT *, shop || '_' || item AS pk, title || '_' || note AS text,
        coalesce(lower(category), 'OTHER') AS label,
        coalesce(flagged = 1, false) OR category IS NULL AS is_candidate
    FROM listings),
candidates AS (SELECT * FROM source WHERE is_candidate),
trusted AS (
    SELECT *, CASE WHEN row_no <= m * 9 // 10 THEN 'fit' WHEN row_no <= m THEN 'validation'
        ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS row_no, count(*) OVER () * 8 // 10 AS m
        FROM source WHERE NOT is_candidate)),
training_rows AS (SELECT * FROM trusted WHERE split <> 'test'),
held_out AS (SELECT * FROM trusted WHERE split = 'test'),
word_counts AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT row_id) AS row_count,
        min(row_id) AS first_row_id, CAST(min([row_id, place - 1])[2] AS INTEGER) AS first_position
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT row_id, {WORDS_SQL} AS words FROM training_rows))
    GROUP BY word),
vocabulary AS (
    SELECT word, CAST(row_number() OVER (ORDER BY occurrences DESC, first_row_id, first_position)
        AS INTEGER) AS slot, occurrences
    FROM word_counts QUALIFY slot <= 999),
bags AS (
    SELECT row_id, coalesce(slots, []) AS slots
    FROM source LEFT JOIN (
        SELECT row_id, list_sort(list(DISTINCT slot)) AS slots
        FROM (SELECT row_id, unnest({WORDS_SQL}) AS word FROM source) JOIN vocabulary USING (word)
        GROUP BY row_id) USING (row_id)),
label_dictionary AS (
    SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, training_rows
    FROM (SELECT label, count(*) AS training_rows FROM training_rows GROUP BY label
        UNION ALL SELECT 'Unknown', 0)),
revisions AS (
    SELECT DISTINCT *, shop || '_' || item AS pk, title || '_' || note AS text,
        coalesce(flagged = 1, false) OR category IS NULL AS is_candidate,
        NOT coalesce(withdrawn, false) AS is_live
    FROM listing_revisions),
run_lines AS (
    SELECT * FROM prediction_records
    WHERE starts_with(file_name, 'cat_pred') AND length(file_name) > 15),
run_fields AS (
    SELECT file_name, record_no, list_transform(
        regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM run_lines),
filed AS (
    SELECT file_name,
        r.fields[list_position(h.fields, 'text')] AS text,
        r.fields[list_position(h.fields, 'prediction')] AS prediction,
        r.fields[list_position(h.fields, 'segment')] AS segment,
        r.fields[list_position(h.fields, 'pk')] AS pk,
        r.fields[list_position(h.fields, 'scored_at')] AS scored_at
    FROM run_fields r JOIN run_fields h USING (file_name)
    WHERE h.record_no = 0 AND r.record_no > 0 AND len(r.fields) = len(h.fields)),
settled AS (
    SELECT pk, count(DISTINCT prediction) AS answers,
        CASE WHEN count(DISTINCT prediction) = 1 THEN min(prediction) END AS prediction
    FROM filed WHERE pk IS NOT NULL AND prediction IS NOT NULL GROUP BY pk),
audited AS (SELECT *, {DISCREPANCY_SQL} FROM source LEFT JOIN settled USING (pk))"""


def scores(name: str, relation: str, version: str = "latest") -> str:
    """Build CTEs that score the distinct texts in ``relation`` with a stored model.

    The ``name`` CTE has ``scored_text``, ``scores``, ``probabilities``, ``classes``, ``class_id``,
    ``predicted`` and ``confidence``. ``<name>_rows`` is ``relation`` with those columns added. Each
    layer's bias is represented as the weight of an extra input with index -1 and constant value 1.
    """
    return f"""
{name}_model AS (SELECT * FROM stored_models WHERE model_version = '{version}'),
{name}_texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, text FROM (SELECT DISTINCT text FROM {relation})),
{name}_slots AS (
    SELECT DISTINCT id, word, slot
    FROM (SELECT id, unnest({WORDS_SQL}) AS word FROM {name}_texts)
    JOIN (SELECT unnest(words) AS word, generate_subscripts(words, 1) AS slot FROM {name}_model)
    USING (word)),
{name}_weights AS NOT MATERIALIZED (
    SELECT id, slot, generate_subscripts(units, 1) AS unit, CAST(unnest(units) AS DOUBLE) AS weight
    FROM (SELECT *
        FROM (SELECT id, slot FROM {name}_slots UNION ALL SELECT id, -1 FROM {name}_texts)
        JOIN (SELECT generate_subscripts(hidden_weights, 1) - 1 AS slot,
                unnest(hidden_weights) AS units
            FROM {name}_model UNION ALL SELECT -1, hidden_bias FROM {name}_model) USING (slot)
        ORDER BY id)),
{name}_outputs AS (
    SELECT unit, generate_subscripts(w, 1) AS class_no, CAST(unnest(w) AS DOUBLE) AS factor
    FROM (SELECT generate_subscripts(output_weights, 1) AS unit, unnest(output_weights) AS w
        FROM {name}_model UNION ALL SELECT -1, output_bias FROM {name}_model)),
{name}_sums AS (SELECT id, unit, sum(weight) AS total FROM {name}_weights GROUP BY id, unit),
{name} AS (
    SELECT id, text AS scored_text, scores, (SELECT classes FROM {name}_model) AS classes,
        list_transform(scores, lambda s: exp(s - top) / mass) AS probabilities,
        CAST(list_position(scores, top) - 1 AS INTEGER) AS class_id,
        (SELECT classes FROM {name}_model)[list_position(scores, top)] AS predicted,
        1 / mass AS confidence
    FROM {name}_texts JOIN (
        SELECT *, list_sum(list_transform(scores, lambda s: exp(s - top))) AS mass
        FROM (SELECT id, list(score ORDER BY class_no) AS scores, max(score) AS top
            FROM (SELECT id, class_no, sum(total * factor) AS score
                FROM (SELECT * FROM {name}_sums WHERE total > 0
                    UNION ALL SELECT id, -1, 1 FROM {name}_texts)
                JOIN {name}_outputs USING (unit) GROUP BY id, class_no)
            GROUP BY id)) USING (id)),
{name}_rows AS (SELECT * FROM {relation} JOIN {name} ON text IS NOT DISTINCT FROM scored_text)"""


def build_labeled_score_ctes(name: str, relation: str, version: str = "latest") -> str:
    """Build CTEs that score a labeled ``relation``.

    The ``name`` CTE has the scored rows plus ``actual`` and ``actual_probability``.
    """
    return f"""{scores(f"{name}_scores", relation, version)},
{name} AS (
    SELECT *, probabilities[list_position(classes, actual)] AS actual_probability
    FROM (SELECT *, if(list_contains(classes, label), label, 'Unknown') AS actual
        FROM {name}_scores_rows))"""


PREDICTED_CANDIDATES_CTES = f"""{BASE_CTES}, {scores("scored", "candidates")},
predicted AS (SELECT *, upper(predicted) AS prediction FROM scored_rows)"""
