"""Build many tables of a run, independent ones side by side.

Tables fall into levels: silver reads only bronze; dimensions, facts and
the inventory summary read only silver; the other summaries read facts and
dimensions. Jobs of one level are submitted concurrently from a small
thread pool, so the cluster runs several small jobs at once instead of
idling between them; levels run in order, so a table is never read before
its job has committed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from strata import session
from strata.plans.context import QUARANTINE_TABLE, Run

SECOND_LEVEL_GOLD = ("daily_sales_summary", "payment_failure_summary",
                     "product_performance_summary", "customer_360_summary")


def level(name: str) -> int:
    layer, table = name.split(".", 1)
    if layer == "bronze":
        return -1
    if layer == "silver":
        return 0
    return 2 if table in SECOND_LEVEL_GOLD else 1


def with_inputs(names: list[str]) -> set[str]:
    """``names`` and, transitively, the tables their jobs read."""
    from strata.plans.gold import INPUTS
    out, todo = set(), list(names)
    while todo:
        name = todo.pop()
        if name in out:
            continue
        out.add(name)
        layer, table = name.split(".", 1)
        if layer == "gold":
            todo.extend(INPUTS.get(table, ()))
    return out


def raise_first(errors: dict[str, str]) -> None:
    """Stop with the first of ``errors``, as text by table."""
    if errors:
        name, text = sorted(errors.items())[0]
        raise RuntimeError(f"{name}: {text}")


def build_tables(run: Run, names: list[str], workers: int = 8, rebuild: bool = False) -> dict[str, str]:
    """Build every listed silver and gold table that is missing, and the
    tables their jobs read, level by level.

    ``rebuild`` builds existing tables anew too, each once in a run. A failing
    job stops neither the others nor the run: the result holds its error text
    (also in ``run.errors``), and its table counts as missing from then on.
    """
    from strata.plans import registry
    run.lake.ensure_partitioned(QUARANTINE_TABLE)
    run.rule_sets()
    wanted = sorted({n for n in with_inputs(names) if level(n) >= 0}, key=level)
    for lvl in sorted({level(n) for n in wanted}):
        batch = [n for n in wanted if level(n) == lvl and n not in run.errors
                 and (n not in run.times if rebuild else not run.lake.exists(n))]

        def one(name: str) -> None:
            begun = session.run_clock()
            try:
                registry.builder(name)(run)
            except Exception as exc:  # whatever stops one job is for the audit to report
                run.errors[name] = f"{type(exc).__name__}: {exc}"
            run.times[name] = (begun, session.run_clock())

        if len(batch) <= 1 or workers <= 1:
            for name in batch:
                one(name)
        else:
            with ThreadPoolExecutor(max_workers=workers) as pool:
                list(pool.map(one, batch))
    return {name: run.errors[name] for name in wanted if name in run.errors}
