"""Game review pipelines that turn landed responses from a store's review API into tables, workbooks and trends."""
