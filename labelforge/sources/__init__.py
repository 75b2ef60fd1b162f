"""Reading and writing: warehouse tables, snapshots, the export ledger, CSV exchange, vectors and bundles."""
