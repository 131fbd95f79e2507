"""Groups of near-duplicate documents on a corpus with more documents than one machine should hold."""

from harvestlake.llm import groups, simhash


def test_no_table_of_documents_is_broadcast(odd_docs, monkeypatch):
    plans = []

    def watched(df, purpose, save=simhash.saved):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return save(df, purpose)

    for module in (groups, simhash):
        monkeypatch.setattr(module, "saved", watched)
    for rows in (simhash.near_duplicates(odd_docs), simhash.keep_one_of_each_group(odd_docs)):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastHashJoin" in plan for plan in plans)
