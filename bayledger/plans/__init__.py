"""Jobs over a folder of tables: reports, ledger upsert, dashboard refresh, mart refresh, publishing and stream runners."""
