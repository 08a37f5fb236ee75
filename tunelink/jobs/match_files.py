"""The file-to-file matching job."""

from pyspark.sql import DataFrame, SparkSession

from tunelink import layouts
from tunelink.filesystem import Location
from tunelink.operators.comparison import compared_matches
from tunelink.scaling.scratch import disk_cache
from tunelink.scaling.sizing import spread
from tunelink.sources.tsv import read_tsv, write_tsv


def match_files(
    spark: SparkSession,
    records_path: str,
    lookup_path: str,
    catalogue_path: str,
    answers_path: str,
    output_path: str,
    single_file: bool = False,
    infer_types: bool = False,
    flags: bool = False,
) -> DataFrame:
    """Read four TSV inputs, run ``match_and_compare`` and write the results in input order.

    The output is a directory of TSV files with headers (one file if ``single_file`` is set) and
    overwrites any previous output. If an input is missing a required column, the job fails before
    writing anything. ``flags`` adds two columns that contain "1" where the key and the song,
    respectively, match the ground truth. Returns the written rows.
    """
    output = Location(spark, output_path)
    for path in (records_path, lookup_path, catalogue_path, answers_path):
        if output.holds(Location(spark, path)):
            raise ValueError(f"the output {output_path} would replace the input {path}")
    # Cache to disk so that single-column scans, such as hot key checks, do not re-parse the text files.
    with disk_cache() as cache:
        result = compared_matches(
            spread(
                read_tsv(
                    spark, records_path, layouts.RECORDS, infer_types, numbered=True
                )
            ),
            read_tsv(spark, lookup_path, layouts.LOOKUP, infer_types),
            read_tsv(spark, catalogue_path, layouts.CATALOGUE, infer_types),
            read_tsv(spark, answers_path, layouts.ANSWERS, infer_types),
            flags,
            cache,
        )
        return write_tsv(
            result, output_path, order_by=["line_no"], single_file=single_file
        )
