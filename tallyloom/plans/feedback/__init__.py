"""Player feedback pipeline: load posts about game updates from workbooks into a star schema and report on trends."""
