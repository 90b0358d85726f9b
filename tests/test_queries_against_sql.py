"""Check that every named query with reference SQL returns the same rows as that SQL on DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    data_dir,
    connect_duckdb,
    plan_of,
    written_frames,
)
from wardhouse import plans
from wardhouse.operators.series import SLICE_ROWS_CONF_KEY

# The reference SQL omits predictions and free-form columns. Other tests cover them.
COLUMNS_NOT_IN_SQL = {
    "blast_radius_ranking": ["reason"],
    "blast_radius_report": ["report_json"],
    "incident_details_merge": ["value_json"],
    "anomaly_incident_linking": ["incident_id"],
    "drift_incident_linking": ["incident_id"],
    "learned_impact_rank": ["predicted_rank"],
    "learned_fault_detector": ["fault_score"],
    "row_count_forecast": ["predicted_rows"],
}

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


def iter_queries_with_sql():
    for module in iter_modules(plans.__path__, "wardhouse.plans."):
        if module.name.endswith("_sql"):
            statements = vars(import_module(module.name))
            for name, query in vars(
                import_module(module.name.removesuffix("_sql"))
            ).items():
                defined_in_module = getattr(
                    query, "__module__", None
                ) == module.name.removesuffix("_sql")
                if defined_in_module and name.upper() in statements:
                    yield name, (query, statements[name.upper()])


QUERIES = dict(iter_queries_with_sql())


@pytest.fixture(scope="module", params=["sample", "odd"])
def results(request, spark, tmp_path_factory):
    """Yield a DuckDB connection for one dataset and futures for the selected queries, which run in a thread pool."""
    is_edge_case = request.param == "odd"
    input_dir = tmp_path_factory.mktemp("odd") if is_edge_case else data_dir("sf0.01")
    if is_edge_case:
        write_edge_case_tables(input_dir)

    def run_query(name):
        """Return the query's rows and final plan. For edge-case tables, include the plan of every DataFrame it wrote."""
        session = spark.newSession()
        if is_edge_case:
            session.conf.set(SLICE_ROWS_CONF_KEY, "12")
        result_df = QUERIES[name][0](session, str(input_dir))
        rows = result_df.toArrow()
        intermediate_dfs = [
            df for df in written_dfs if is_edge_case and df.sparkSession is session
        ]
        return rows, "\n".join(map(plan_of, [*intermediate_dfs, result_df]))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with written_frames() as written_dfs:
        yield connect_duckdb(str(input_dir)), {
            name: pool.submit(run_query, name) for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    connection, futures = results
    rows, plan = futures[name].result()
    assert assert_matches_sql(
        rows, connection, QUERIES[name][1]
    ) == COLUMNS_NOT_IN_SQL.get(name, [])
    # Spark passes each micro-batch to its handler as an RDD-backed DataFrame.
    allowed_operators = {"ExistingRDD"} if name.startswith("stream_") else set()
    assert {
        operator for operator in SLOW_OPERATORS if operator in plan
    } <= allowed_operators
