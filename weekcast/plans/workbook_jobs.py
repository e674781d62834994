"""Jobs that start from uploaded workbooks: decoding, the whole forecast flow, and the flat CSV layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import forecast as fc
from weekcast.operators import timeline
from weekcast.operators.association import phik_matrix
from weekcast.operators.permutation import permutation_importance
from weekcast.plans import explanation as ex
from weekcast.plans.common import bank, output_dir, stage
from weekcast.plans.forecasting import ILLNESS_MODELS, SALES_MODELS, illness_timeline, sales_timeline
from weekcast.session import ensure_checkpoint_dir
from weekcast.sources.forecast_csv import write_forecast_csv
from weekcast.sources.tables import read_table
from weekcast.sources.workbook import FIRST_DATA_ROW, flatten_headers, read_wide_csv, workbook_panel, write_wide_csv
from weekcast.sources.xlsx import decode_uploads, latest_readable, unreadable, upload_cells


def workbook_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every uploaded file once; publish the cells, and the uploads that cannot be read."""
    out = output_dir(spark, "workbook_file_ingest")
    uploads = stage(decode_uploads(read_table(spark, data_dir, "workbook_files")), out + "/uploads")
    unreadable(uploads).write.parquet(out + "/unreadable")
    return stage(upload_cells(uploads), out + "/sheet_cells")


def preview(cells: DataFrame) -> DataFrame:
    """Every data cell under its flattened column name, for a look at what was uploaded."""
    names = flatten_headers(cells).select("file_path", "sheet_col", "column_name")
    data = cells.filter(F.col("sheet_row") >= FIRST_DATA_ROW)
    return data.join(names, ["file_path", "sheet_col"], "left").select("file_path", "sheet_row", "sheet_col", "column_name", "cell_text")


def publish_explanation(p: DataFrame, growth, out: str) -> None:
    """Write a panel's attributions, the permutation importance of its ten strongest drivers, and the association matrix."""
    rows = stage(ex.explain_rows(p), out + "/explained_rows")
    ex.attributions(rows, growth).withColumnRenamed("series_id", "file_path").write.parquet(out + "/attributions")
    importance = permutation_importance(rows, growth, ex.FEATURES, "growth", ex.KEYS)
    ex.top_importances(importance).write.parquet(out + "/importance")
    phik_matrix(ex.association_rows(rows, growth), [*ex.FEATURES, "prediction"]).write.parquet(out + "/association")


def workbook_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """From uploaded files to forecasts, each workbook being one series.

    Takes each workbook's latest readable upload and writes, beside the returned sales forecasts:
    unreadable uploads, a preview, one CSV file per workbook, sales and illness timelines with
    advertising markers, attributions, permutation importance and the association matrix.
    """
    ensure_checkpoint_dir(spark)
    out = output_dir(spark, "workbook_forecast_run")
    uploads = stage(decode_uploads(read_table(spark, data_dir, "workbook_files")), out + "/uploads")
    unreadable(uploads).write.parquet(out + "/unreadable")
    cells = upload_cells(latest_readable(uploads))
    preview(cells).write.parquet(out + "/preview")
    rows = workbook_panel(cells).where("week_start is not null")
    p = stage(rows.withColumnRenamed("file_path", "series_id"), out + "/panel")

    models = bank(spark, data_dir, [*SALES_MODELS, *ILLNESS_MODELS, ex.GROWTH_MODEL])
    sales = stage(fc.forecast_sales(p, models), out + "/sales_forecast")
    write_forecast_csv(sales.withColumnRenamed("series_id", "file_path"), out + "/csv", keys=("file_path",))
    sales_timeline(p, sales).withColumnRenamed("series_id", "file_path").write.parquet(out + "/sales_timeline")
    illness = fc.forecast_illness(p, models)
    illness_timeline(p, illness).withColumnRenamed("series_id", "file_path").write.parquet(out + "/illness_timeline")
    timeline.ad_timing_markers(p).withColumnRenamed("series_id", "file_path").write.parquet(out + "/markers")
    publish_explanation(p, models[ex.GROWTH_MODEL], out)
    return sales.select(F.col("series_id").alias("file_path"), "horizon", "week_start", "week", F.col("forecast").alias("revenue"))


def wide_csv_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each workbook's cells as a CSV file in the flat weekly layout and read the files into a typed panel."""
    path = output_dir(spark, "wide_csv_panel") + "/csv"
    write_wide_csv(read_table(spark, data_dir, "sheet_cells"), path)
    return read_wide_csv(spark, path)
