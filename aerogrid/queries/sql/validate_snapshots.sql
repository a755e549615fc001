SELECT * FROM snapshot_checks
