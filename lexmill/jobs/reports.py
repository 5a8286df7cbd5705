"""Job that writes the resource usage report as text."""

from pyspark.sql import DataFrame

from lexmill.operators.resources import report_header, report_lines, resource_report
from lexmill.plans.scratch import materialize
from lexmill.sources.results import write_report


def write_resource_report(
    runs: DataFrame, samples: DataFrame, output_path: str
) -> DataFrame:
    """Write a header and one line per run to the new folder `output_path`; return the lines."""
    lines = materialize(report_lines(resource_report(runs, samples)))
    write_report(lines, report_header(), "run_id", output_path)
    return lines
