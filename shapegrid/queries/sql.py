"""DuckDB SQL fragments shared by the brute-force reference queries. Functions return subqueries or expressions."""

from __future__ import annotations

ALL_FINITE_PREDICATE = (
    "len(points) > 0 AND len(list_filter(points, lambda x: isfinite(x))) = len(points)"
)
VALID_SERIES_PREDICATE = f"len(points) = 256 AND {ALL_FINITE_PREDICATE} AND list_min(points) < list_max(points)"
DISTANCE = "round(list_distance(q.z, s.z), 6)"
CORRELATION = "round(list_dot_product(q.z, s.z) / 256, 9)"


def undisputed(table: str, key: str = "series_id") -> str:
    return f"(SELECT * FROM (SELECT DISTINCT * FROM {table}) QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"


def with_znormalized(rows: str, baseline: str = "points") -> str:
    """Add column ``z``: the points z-normalized using the ``mean`` and ``deviation`` of ``baseline``."""
    return f"""(
        SELECT *, list_transform(points, lambda x: (x::DOUBLE - mean) / deviation) AS z
        FROM (SELECT *, list_avg({baseline}::DOUBLE[]) AS mean, list_stddev_pop({baseline}::DOUBLE[]) AS deviation FROM {rows})
    )"""


def shapes(table: str, key: str = "series_id") -> str:
    return with_znormalized(
        f"(SELECT * FROM {undisputed(table, key)} WHERE {VALID_SERIES_PREDICATE})"
    )


def drawn_vectors(length: str = "256") -> str:
    return f"""(
        SELECT j AS vector_no,
               list_transform(range(n), lambda i: if(md5('42:' || j || ':' || i) < '8', 1, -1)::DOUBLE) AS weights
        FROM range(30) t(j), (SELECT {length} AS n)
    )"""


def with_sketch(rows: str) -> str:
    """Add column ``sketch``. Divide last so that rounding error cannot turn an exact 0 negative."""
    return f"""(
        SELECT r.*, list_transform(matrix, lambda weights: list_dot_product(centred, weights) / deviation) AS sketch
        FROM (SELECT *, list_transform(points, lambda x: x::DOUBLE - mean) AS centred FROM {rows}) r,
             (SELECT list(weights::DOUBLE[] ORDER BY vector_no) AS matrix FROM projection_vectors)
    )"""


def coordinate(value: str, cell_width: str = "2") -> str:
    return f"(trunc({value} / {cell_width}) - ({value} < 0)::INT)::INT"


def postings(rows: str) -> str:
    """Explode each sketched row into one row per grid with its cell coordinates."""
    return f"""(
        SELECT r.*, g::INT AS grid_id,
               {coordinate("sketch[2 * g + 1]")} AS dim_1, {coordinate("sketch[2 * g + 2]")} AS dim_2
        FROM {rows} r, range(15) t(g)
    )"""


def votes(cell_width: str = "2", grid_dim: int = 2, reach: int = 0) -> str:
    """Return an expression counting the grids in which the cells of ``q`` and ``s`` are within ``reach``."""

    def match_predicate(index: int) -> str:
        return f"abs({coordinate(f'q.sketch[{index}]', cell_width)} - {coordinate(f's.sketch[{index}]', cell_width)}) <= {reach}"

    grid_predicates = (
        " AND ".join(map(match_predicate, range(start, start + grid_dim)))
        for start in range(1, 31, grid_dim)
    )
    return (
        "(" + " + ".join(f"({predicate})::INT" for predicate in grid_predicates) + ")"
    )


def ranked(rows: str, k: str = "10", order_by: str = "distance") -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY {order_by}, series_id)::INT AS rank
        FROM {rows} QUALIFY rank <= {k}
    )"""


def candidates(
    queries: str, series: str, condition: str = "true", cutoff: int = 9
) -> str:
    return f"""(
        SELECT q.query_id, s.series_id, {DISTANCE} AS distance
        FROM {queries} q, {series} s WHERE {votes()} > {cutoff} AND {condition}
    )"""


def sweep_thresholds(series: str) -> str:
    """Count candidate pairs at thresholds from 0.1 to 0.9, stopping after the first with no candidates."""
    return f"""(
        SELECT * FROM (
            SELECT tenth / 10 AS threshold, (15 * tenth // 10)::INT AS cutoff, count(votes) AS candidates
            FROM range(1, 10) t(tenth)
            LEFT JOIN (SELECT {votes()} AS votes FROM {QUERIES} q, {series} s) ON votes > 15 * tenth // 10
            GROUP BY tenth
        )
        QUALIFY lag(candidates, 1, 1) OVER (ORDER BY threshold) > 0
    )"""


def minutes(condition: str = "true") -> str:
    return f"""(
        SELECT sensor_id, floor(epoch_us(read_at) / 60000000)::BIGINT AS minute,
               avg(reading::DOUBLE) AS value, count(*) AS readings
        FROM (SELECT DISTINCT * FROM sensor_readings)
        WHERE read_at IS NOT NULL AND isfinite(reading) AND {condition} GROUP BY ALL
    )"""


def windows(step: int, condition: str = "true") -> str:
    """Select each sensor's complete, non-constant 256-minute windows that start at a multiple of ``step``."""
    return with_znormalized(f"""(
        SELECT sensor_id, minute AS start, make_timestamp(minute * 60000000) AS window_start,
               list(value) OVER (
                   PARTITION BY sensor_id ORDER BY minute RANGE BETWEEN CURRENT ROW AND 255 FOLLOWING
               ) AS points
        FROM {minutes(condition)}
        QUALIFY start % {step} = 0 AND len(points) = 256 AND list_min(points) < list_max(points)
    )""")


SERIES_SHAPES = shapes("time_series")
QUERY_SHAPES = shapes("query_series", "query_id")
SERIES = with_sketch(SERIES_SHAPES)
QUERIES = with_sketch(QUERY_SHAPES)
ARRIVALS = with_sketch(shapes("new_series"))
APPENDED = f"(SELECT * FROM {ARRIVALS} ANTI JOIN {SERIES_SHAPES} USING (series_id))"
SERIES_AFTER_APPEND = f"(SELECT * FROM {SERIES} UNION ALL SELECT * FROM {APPENDED})"
MANIFEST_SERIES = f"""(
    SELECT s.* FROM {with_sketch(shapes("time_series", "dataset, series_id"))} s
    JOIN manifest_lines m ON s.dataset = nullif(trim(m.dataset, ' '), '')
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY line_no) = 1
)"""
ALL_DISTANCES = f"(SELECT query_id, series_id, {DISTANCE} AS distance FROM {QUERY_SHAPES} q, {SERIES_SHAPES} s)"
ALL_VOTES = (
    f"(SELECT query_id, series_id, {votes()} AS votes FROM {QUERIES} q, {SERIES} s)"
)
STANDARD_LENGTH = """(
    SELECT len(points) AS n FROM time_series WHERE len(points) > 0 GROUP BY n ORDER BY count(*) DESC, n LIMIT 1
)"""
LABELS = """(
    SELECT series_id, min(shape_class) AS shape_class FROM series_labels l
    GROUP BY series_id HAVING count(DISTINCT l.shape_class) = 1
)"""
LATEST_CHANGES = """(
    SELECT * FROM series_changes WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)"""
MERGED_COLLECTION = f"""(
    SELECT series_id, points, NULL::BIGINT AS change_id
    FROM {undisputed("time_series")} ANTI JOIN {LATEST_CHANGES} USING (series_id)
    UNION ALL SELECT series_id, points, change_id FROM {LATEST_CHANGES} WHERE op = 'put'
)"""
