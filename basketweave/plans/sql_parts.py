"""DuckDB SQL fragments shared by the plan definitions."""

from __future__ import annotations

WHITE_SPACE = r"[ \t\n\x0B\f\r]"
VALID_ITEM = "coalesce(regexp_full_match(item, 'item0*[0-9]{1,3}'), false)"
NON_NULL_ITEMS = "coalesce(list_filter(items, lambda i: i IS NOT NULL), [])"

# One row per item occurrence, with its ``basket_id``.
BASKET_ITEMS = "SELECT * FROM (SELECT * EXCLUDE (items), unnest(items) AS item FROM baskets) WHERE item NOTNULL"
ORDER_ITEMS = "SELECT DISTINCT order_id AS basket_id, item FROM order_entries WHERE order_id NOTNULL AND item NOTNULL"

PARSED_LINES = """
    SELECT * EXCLUDE (fields), fields[1] AS id, fields[2:] AS items
    FROM (SELECT *, string_split(rtrim(line_text, '|'), '|') AS fields FROM basket_lines)"""
LINE_ITEMS = f"SELECT line_id AS basket_id, landed_at, unnest(items) AS item FROM ({PARSED_LINES})"

STORED_COUNTS = r"""
    SELECT folder, file_name, line_no, t[1] AS item_a, t[2] AS item_b, TRY_CAST(t[3] AS BIGINT) AS cnt
    FROM (SELECT *, regexp_extract_all(line_text, '[^ \t\n\x0B\f\r]+') AS t FROM count_lines)
    WHERE starts_with(file_name, 'part-') AND len(t) = 3 AND regexp_full_match(t[3], '[+-]?[0-9]+')
      AND cnt NOTNULL"""

CORRECTED_BASKETS = """
    SELECT basket_id, w.change_id, if(w.change_id NOTNULL, w.items, b.items) AS items,
           CASE WHEN w.change_id ISNULL THEN 'kept' WHEN b.basket_id ISNULL THEN 'inserted' ELSE 'updated' END AS action
    FROM baskets b FULL JOIN (
        SELECT * FROM basket_changes WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY changed_at DESC, change_id DESC) = 1
    ) w USING (basket_id)
    WHERE change_kind IS DISTINCT FROM 'delete'"""
CORRECTED_ITEMS = f"SELECT basket_id, unnest(items) AS item FROM ({CORRECTED_BASKETS})"


def to_utc(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to UTC wall-clock time."""
    return f"({timestamp_expr} AT TIME ZONE 'UTC')"


def is_unsafe_item(item_expr: str) -> str:
    """Build a predicate that checks whether an item is empty or contains ASCII whitespace."""
    return f"({item_expr} = '' OR regexp_matches({item_expr}, '{WHITE_SPACE}'))"


def joined(items_expr: str) -> str:
    """Build an expression that joins a list into a pipe-delimited string."""
    return f"coalesce(array_to_string({items_expr}, '|'), '')"


def item_supports(items_sql: str) -> str:
    """Build a query for ``item, n``, where ``n`` is the number of baskets containing the item."""
    return (
        f"SELECT item, count(DISTINCT basket_id) AS n FROM ({items_sql}) GROUP BY item"
    )


def weighted_pair_counts(items_sql: str, *group_cols: str) -> str:
    """Build a query for ``item_a, item_b, n_baskets, pairs_cnt, stripes_cnt`` per non-null value of ``group_cols``."""
    group_prefix = "".join(f"{col_name}, " for col_name in group_cols)
    return f"""
    WITH m AS (SELECT {group_prefix} basket_id, item, count(*) AS n FROM ({items_sql}) GROUP BY ALL)
    SELECT {group_prefix} a.item AS item_a, b.item AS item_b, count(*) AS n_baskets,
           sum(2 * a.n * b.n)::BIGINT AS pairs_cnt, sum(b.n)::BIGINT AS stripes_cnt
    FROM m a JOIN m b USING ({group_prefix} basket_id) WHERE a.item < b.item GROUP BY ALL"""


def counts(items_sql: str, measure: str, *group_cols: str) -> str:
    """Build a query for ``item_a, item_b`` and one measure from ``weighted_pair_counts``, aliased as ``cnt``."""
    return f"SELECT {', '.join([*group_cols, 'item_a', 'item_b'])}, {measure} AS cnt FROM ({weighted_pair_counts(items_sql, *group_cols)})"


def symmetrize_pairs(pairs_sql: str) -> str:
    """Build a query that emits each pair in both directions as ``item, neighbor``."""
    return f"""
    SELECT unnest([item_a, item_b]) AS item, unnest([item_b, item_a]) AS neighbor, * EXCLUDE (item_a, item_b)
    FROM ({pairs_sql})"""


def top_ten(source_sql: str, partition_by: str, order: str) -> str:
    """Build a query for the top ten rows of each partition, with their ``rank``."""
    return f"SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS rank FROM ({source_sql}) QUALIFY rank <= 10"


def lists(pair_counts_sql: str, *group_cols: str) -> str:
    """Build a query for each item's top ten neighbors by count: ``item, neighbor, cnt, rank``."""
    return top_ten(
        symmetrize_pairs(pair_counts_sql),
        ", ".join([*group_cols, "item"]),
        "cnt DESC, neighbor",
    )


def pairs_with_support(items_sql: str) -> str:
    """Build a query for ``item_a, item_b``, their basket count ``cnt``, supports ``n_a, n_b`` and ``total`` baskets."""
    return f"""
    WITH s AS ({item_supports(items_sql)})
    SELECT c.*, a.n AS n_a, b.n AS n_b, (SELECT count(DISTINCT basket_id) FROM ({items_sql})) AS total
    FROM ({counts(items_sql, "n_baskets")}) c JOIN s a ON a.item = item_a JOIN s b ON b.item = item_b"""


PAIRS_COUNTS = counts(BASKET_ITEMS, "pairs_cnt")
STRIPES_COUNTS = counts(BASKET_ITEMS, "stripes_cnt")
COOCCURRENCE_COUNTS = counts(BASKET_ITEMS, "n_baskets")
COOCCURRENCE_LISTS = lists(COOCCURRENCE_COUNTS)
