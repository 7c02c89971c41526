"""Message and run-log alerting on Spark.

The package turns a phone message store (messages, senders, chats, an alert
ledger) and the captured output of package-manager maintenance runs into
alerts, digests and audits.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's native column expressions, so the same code runs
in batch jobs and inside Structured Streaming micro-batches.

Subpackages:

* ``sources``   - readers with declared schemas (message store, ledger, run logs)
* ``functions`` - column expressions (time decoding, keyword matching, rendering)
* ``operators`` - filters, joins, ranking, sections, audits and analytics
* ``sinks``     - ledger, outbox, delivery, report and deduplicated store writers
* ``plans``     - end-to-end pipelines and ready-to-run jobs over a table folder
* ``streaming`` - the pipelines as Structured Streaming queries
* ``ml``        - a text classifier for outage notices
"""

__version__ = "0.1.0"
