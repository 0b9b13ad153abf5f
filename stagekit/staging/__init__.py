"""Staging loads: snapshot and incremental loads of one table, and ordered loads of many."""

from stagekit.staging.stage import StageReport, TableLoad, prepare_load, publish_load, stage_many, stage_table

__all__ = ["StageReport", "TableLoad", "prepare_load", "publish_load", "stage_many", "stage_table"]
