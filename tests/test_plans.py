"""Physical-plan properties the jobs rely on at scale."""

from phrasemill.jobs import querylog, web


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_web_job_scans_each_page_once_with_pruned_columns(spark, sf001):
    plan = _plan(web.web_phrase_counts(spark, sf001))
    assert plan.count("page_from_payload(") == 1
    assert plan.count("unescape_html(") == 1
    assert "IsNotNull(target_uri)" in plan
    assert "ReadSchema: struct<target_uri:string,payload:binary>" in plan
    # partial aggregation before the shuffle on the phrase
    assert "partial_count" in plan


def test_trusted_job_joins_before_scanning(spark, sf001):
    plan = _plan(web.trusted_phrase_counts(spark, sf001))
    join = plan.find("BroadcastHashJoin")
    scan = plan.find("page_from_payload(")
    assert join > scan > 0  # the tree prints parents first: the join sits below the scan
    assert plan.count("page_from_payload(") == 1


def test_reformulations_scan_the_log_once(spark, sf001):
    moves = querylog.query_reformulations(spark, sf001)
    moves.collect()
    plan = _plan(moves).split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert plan.count("ReusedExchange") == 1
    # the lines themselves are shuffled once; the rest are counts by chunk and by query
    by_chunk = [line for line in plan.split("\n") if " Exchange hashpartitioning(user_id" in line and "_chunk" in line]
    assert len(by_chunk) <= 2
