"""K-nearest-neighbour imputation within each edition, without an all-pairs comparison.

Every runner is a *donor* for its known paces and makes a *request* for its missing ones.

1. Runners with identical profiles are deduplicated into one request, and only the first k are kept as donors.
2. Median cuts partition the runners into size-bounded `blocks` of similar runners.
3. Each request searches its own block. The k-th smallest distance found so far is its distance limit.
4. It probes the most promising block within the limit, and then the next few. Each round tightens the limit.
5. An exact search then probes all remaining blocks within the limit.

The steps are the same for editions of any size, no task holds more than one block, and editions are independent.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from splitline.course import SPLITS
from splitline.functions.sql_text import sql_array
from splitline.operators.hints import broadcast_if_small
from splitline.operators.imputation.block_search import (
    DONOR_COLUMNS,
    NEIGHBOURS_TYPE,
    QUERY_COLUMNS,
    search_block,
    search_in_batches,
)
from splitline.operators.imputation.blocks import BLOCK_KEY, REQUEST_KEY, BlockLayout
from splitline.operators.imputation.encoding import (
    has_missing_pace,
    build_pace_profiles,
)
from splitline.session import CODEGEN_SETTINGS, run_concurrently, set_defaults
from splitline.sources.scratch import checkpoint, checkpoint_with_aggregate

# About 15 MB per task. Skipping donors within a task is far cheaper than probing another block.
BLOCK_ROWS = 131_072
PROBES = 4
_QUERIES_PER_TASK = 16_384

_SPLIT_INDICES = range(len(SPLITS))
_PROFILE_KEY = ["edition_id", "gender", "age_cat", "paces"]
_NEIGHBOURS_FIELD = StructField("found", from_arrow_type(NEIGHBOURS_TYPE))


def nearest_donor_fills(
    runners: DataFrame,
    encoding: DataFrame,
    neighbours: int = 5,
    probes: int = PROBES,
    exact: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Impute each null pace with the mean of its nearest donors, reported in ``n_donors`` and ``donor_ids``.

    The squared distance between two runners is the mean squared difference over their shared scaled
    paces and their one-hot gender and age class indicators. Ties are broken by the smaller ``row_id``.

    If ``exact`` is false, a request with enough donors stops after ``probes`` other blocks per missing pace.
    """
    if neighbours < 1 or probes < 1:
        raise ValueError("neighbours and probes must be at least 1")
    set_defaults(runners.sparkSession, CODEGEN_SETTINGS)
    # Lead with a hash: the sort compares full rows only when the first key ties, and hashes rarely collide.
    copy_no = row_number().over(
        Window.partitionBy(xxhash64(*_PROFILE_KEY), *_PROFILE_KEY).orderBy("row_id")
    )
    metric_params = encoding.selectExpr(
        "edition_id", "scales", "size(genders) + size(age_classes) AS n_categories"
    )
    profiles = (
        build_pace_profiles(runners)
        .withColumn("copy_no", copy_no)
        .where(F.col("copy_no") <= neighbours)
    )
    layout = BlockLayout(
        profiles.join(metric_params, "edition_id"), max(block_rows, neighbours)
    )
    requests = _search_own_block(layout.rows, neighbours)
    if layout.rounds:
        requests = _search_other_blocks(requests, layout, neighbours, probes, exact)

    fills = build_pace_profiles(runners.where(has_missing_pace())).join(
        requests.select(*_PROFILE_KEY, "found"), _PROFILE_KEY
    )
    return (
        fills.withColumn("split_no", explode(array_distinct("found.split_no")))
        .withColumn("donors", expr("filter(found, donor -> donor.split_no = split_no)"))
        .selectExpr(
            *("edition_id", "row_id", "split_no"),
            "aggregate(donors.pace, 0D, (total, pace) -> total + pace) / size(donors) AS pace",
            "size(donors) AS n_donors",
            "sort_array(donors.donor_id) AS donor_ids",
        )
    )


def _search_own_block(profiles: DataFrame, neighbours: int) -> DataFrame:
    """Return each request with the nearest donors in its own block.

    Entries of ``limits`` are null except for missing paces that have donors.
    """

    def split_queries_and_donors(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, pa.Table]:
        """Return the queries and donors. Donor columns are copied, as a column keeps its whole batch in memory."""
        query_batches, donor_batches = [], []
        for batch in batches:
            query_batches.append(
                batch.filter(pc.greater(pc.list_value_length(batch["limits"]), 0))
            )
            donor_batches.append(
                pa.record_batch(
                    {name: pa.concat_arrays([batch[name]]) for name in DONOR_COLUMNS}
                )
            )
        return pa.concat_batches(query_batches), pa.Table.from_batches(donor_batches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, donors = split_queries_and_donors(batches)
        if len(queries):
            for indices, limits, found in search_in_batches(
                pa.table(queries), donors, neighbours
            ):
                result = queries.take(indices).set_column(
                    queries.column_names.index("limits"), "limits", limits
                )
                yield result.append_column("found", found)
        # Python workers are reused across tasks and would otherwise retain their peak memory while idle.
        del queries, donors
        pa.default_memory_pool().release_unused()

    limits = sql_array(
        f"IF(paces[{i}] IS NULL AND scales[{i}] IS NOT NULL, double('inf'), NULL)"
        for i in _SPLIT_INDICES
    )
    is_request = (F.col("copy_no") == 1) & array_max(limits).isNotNull()
    # Donor-only rows get empty arrays: Spark's Arrow writer takes quadratic time on consecutive null arrays.
    request_columns = {"limits": limits, "scales": F.col("scales")}
    df = profiles.withColumns(
        {
            name: when(is_request, col).otherwise(array())
            for name, col in request_columns.items()
        }
    )
    results = df.groupBy(*BLOCK_KEY).applyInArrow(
        search, StructType([*df.schema, _NEIGHBOURS_FIELD])
    )
    return results.withColumn("visited", array("block")).drop("block", "copy_no")


def _search_other_blocks(
    own_block_results: DataFrame,
    layout: BlockLayout,
    neighbours: int,
    probes: int,
    exact: bool,
) -> DataFrame:
    # Repartition to avoid skew: runners with missing paces cluster in a few blocks, whose tasks would get all later work.
    repartitioned = own_block_results.repartition(*REQUEST_KEY)
    requests, boxes = run_concurrently(
        own_block_results.sparkSession,
        [lambda: checkpoint(repartitioned), layout.boxes],
    )

    def run_probe_round(
        requests: DataFrame, condition: str = "true", max_blocks: int | None = None
    ) -> DataFrame:
        queries = requests.where(condition).select(
            "edition_id", "known", "visited", *QUERY_COLUMNS
        )
        return _probe_blocks(
            requests, boxes.within_reach(queries, max_blocks), layout.rows, neighbours
        )

    requests = run_probe_round(requests, max_blocks=1)
    if probes > 1:
        requests = run_probe_round(requests, max_blocks=probes - 1)
    return run_probe_round(
        requests, "true" if exact else "array_max(limits) = double('inf')"
    )


def _merge_neighbours(requests: DataFrame, neighbours: int) -> DataFrame:
    """Merge ``more_found`` into ``found``, keeping each split's k nearest donors and the k-th distance as its limit.

    Most requests have no new donors and are left unchanged.
    """

    def update_if_new_donors(df: DataFrame, name: str, value: str) -> DataFrame:
        return df.withColumn(name, expr(f"IF(size(more_found) > 0, {value}, {name})"))

    is_top_k = f"get(found, i - {neighbours}).split_no IS DISTINCT FROM donor.split_no"
    kth_distance = f"get(filter(found, donor -> donor.split_no = i + 1), {neighbours - 1}).distance"
    return (
        requests.transform(
            update_if_new_donors, "found", "sort_array(concat(found, more_found))"
        )
        .transform(
            update_if_new_donors, "found", f"filter(found, (donor, i) -> {is_top_k})"
        )
        .transform(
            update_if_new_donors,
            "limits",
            f"transform(limits, (old, i) -> nvl2(old, coalesce({kth_distance}, old), NULL))",
        )
    )


def _probe_blocks(
    requests: DataFrame, visits: DataFrame, donors: DataFrame, neighbours: int
) -> DataFrame:
    """Search the blocks listed in ``visits`` and merge the donors found into the requests."""
    visits, n_visits = checkpoint_with_aggregate(
        visits.select(*BLOCK_KEY, *QUERY_COLUMNS), count("*")
    )
    if not n_visits:
        return requests
    probe_results = (
        _visit(visits, donors, neighbours)
        .groupBy(*REQUEST_KEY)
        .agg(
            flatten(collect_list("found")).alias("more_found"),
            collect_list("block").alias("more_visited"),
        )
    )
    visited = coalesce(concat("visited", "more_visited"), "visited")
    merged = requests.join(probe_results, REQUEST_KEY, "left").withColumn(
        "visited", visited
    )
    return checkpoint(_merge_neighbours(merged, neighbours).select(*requests.columns))


def _visit(visits: DataFrame, donors: DataFrame, neighbours: int) -> DataFrame:
    """Search each visit's block. Hot blocks are replicated and their queries salted to spread the load across tasks."""
    replica_counts = broadcast_if_small(
        visits.groupBy(*BLOCK_KEY).agg(
            ceil(count("*") / _QUERIES_PER_TASK).alias("copies")
        )
    )
    salted_queries = visits.join(replica_counts, BLOCK_KEY).withColumn(
        "copy", pmod(xxhash64("row_id"), "copies")
    )
    replicated_donors = donors.join(replica_counts, BLOCK_KEY).withColumn(
        "copy", explode(expr("sequence(0L, copies - 1)"))
    )
    keys = [*BLOCK_KEY, "copy"]
    result_columns = [*REQUEST_KEY, "block"]

    def group_by_salted_key(df: DataFrame, *columns: str):
        # Both sides derive from the same DataFrame, so Spark needs fresh aliases to disambiguate their columns.
        return df.select(
            *(F.col(name).alias(name) for name in (*keys, *columns))
        ).groupBy(*keys)

    def search(query_table: pa.Table, donor_table: pa.Table) -> pa.Table:
        return query_table.select(result_columns).append_column(
            "found", search_block(query_table, donor_table, neighbours)
        )

    cogrouped = group_by_salted_key(salted_queries, *QUERY_COLUMNS).cogroup(
        group_by_salted_key(replicated_donors, *DONOR_COLUMNS)
    )
    return cogrouped.applyInArrow(
        search, StructType([*visits.select(*result_columns).schema, _NEIGHBOURS_FIELD])
    )
