"""Writers: partitioned tables, ledger, outbox, delivery, report and the message store."""
