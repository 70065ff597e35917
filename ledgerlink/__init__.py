"""Payment-to-ledger tie-out on Spark.

The package turns change-data-capture extracts of settlement events, general
ledger journal lines and merchants into a deduplicated settlement subledger
fact and a daily tie-out against merchant payable postings, with audit hashes,
data controls, incremental refreshes and a run log.

Modules:

* ``functions``  - column expressions shared by the jobs (row hash, sign rule).
* ``sources``    - reading landed extracts; storing, upserting and logging tables.
* ``operators``  - DataFrame -> DataFrame steps: staging, ledger, reconciliation,
  evidence, controls, history, certification and analysis.
* ``plans``      - end-to-end jobs: full build, incremental refresh, backfill,
  replay, and the per-result job entry points over a landing directory.
* ``streaming``  - Structured Streaming jobs that keep the fact and alerts
  current as change rows arrive.
"""

from ledgerlink.session import configure, shared_dir

__all__ = ["configure", "shared_dir"]
