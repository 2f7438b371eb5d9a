"""Whole jobs: each public function takes (spark, data_dir) and returns a DataFrame.

Jobs that must leave tables behind (quarantine tables, predictions,
parameter tables, models) write them under a fresh folder below the
session's checkpoint folder (see ``keelson.session.work_dir``).
"""
