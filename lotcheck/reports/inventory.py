"""Row counts of the stored outputs, to check for lost or duplicated rows after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import Sql, literal
from lotcheck.operators.frames import aggregate, union_by_name
from lotcheck.operators.review import QUEUE_KEY
from lotcheck.schema import ROW_ID
from lotcheck.sheets import SHEETS
from lotcheck.sources.queue import QUEUE, ReviewQueue
from lotcheck.sources.run_log import LOG, RunLog
from lotcheck.sources.store import Store
from lotcheck.sources.tables import read_cleaned


def stored_output_sizes(store: Store) -> DataFrame:
    """Count rows and distinct keys in the four cleaned tables, the review queue and the run log."""
    cleaned = read_cleaned(store)
    return union_by_name(
        [
            *(
                _count_rows_and_keys(sheet.cleaned_name, cleaned[sheet.name], ROW_ID)
                for sheet in SHEETS
            ),
            _count_rows_and_keys(
                QUEUE, ReviewQueue(store).read(), *map(or_empty, QUEUE_KEY)
            ),
            _count_rows_and_keys(LOG, RunLog(store).history(), "sheet_processed"),
        ]
    )


def _count_rows_and_keys(table_name: str, df: DataFrame, *key_exprs: Sql) -> DataFrame:
    key_count = f"count(DISTINCT {', '.join(key_exprs)})"
    return aggregate(
        df,
        output_table=literal(table_name),
        stored_rows="count(*)",
        distinct_keys=key_count,
    )
