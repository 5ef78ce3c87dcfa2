"""Keyword dictionaries stored as a directory of JSON files, each a flat token-to-label mapping."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill.functions.text import capitalize
from advertmill.sources.files import source_file_path
from advertmill.sources.folders import HadoopPath

FILE_NAME_SUFFIX = "_keywords"


def read_dictionary_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every '.json' file in a directory into (dictionary, token, label) rows.

    The dictionary name comes from the file name: 'skill_keywords.json' becomes 'Skill'. Invalid
    JSON fails the read, as it would otherwise silently remove the tags from every advert.
    """
    files_df = spark.read.option("pathGlobFilter", "*.json").text(
        str(path), wholetext=True
    )
    file_name = F.substring_index(source_file_path(), "/", -1)
    dictionary_name = capitalize(
        F.replace(F.substring_index(file_name, ".", 1), F.lit(FILE_NAME_SUFFIX))
    )
    entries = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    return (
        files_df.select(
            dictionary_name.alias("dictionary"),
            F.explode(entries).alias("token", "label"),
        )
        .where("label IS NOT NULL")
        .groupBy("dictionary", "token")
        .agg(F.min("label").alias("label"))
    )


def write_dictionary_folder(entries_df: DataFrame, path: str) -> None:
    """Write each dictionary to a new, pretty-printed JSON file for manual editing.

    Dictionaries whose names differ only in case are merged, keeping the minimum label per token.
    """
    token_to_label = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("token", "label")))
    )
    json_df = (
        entries_df.groupBy(F.hex(F.lower("dictionary")).alias("name"), "token")
        .agg(F.min("label").alias("label"))
        .groupBy("name")
        .agg(F.to_json(token_to_label, {"pretty": "true"}))
    )
    # Spark generates its own output file names, so write to a staging directory and then rename.
    output_dir = HadoopPath(entries_df.sparkSession, path)
    staging_name = f"_staging-{uuid.uuid4().hex}"
    json_df.write.partitionBy("name").text(output_dir / staging_name)
    try:
        for partition in output_dir.names(f"{staging_name}/name=*"):
            name = bytes.fromhex(partition.removeprefix("name=")).decode()
            if "/" in name:
                raise ValueError(f"the dictionary name {name!r} cannot be a file name")
            (part_file,) = output_dir.names(f"{staging_name}/{partition}/part-*")
            output_dir.rename(
                f"{staging_name}/{partition}/{part_file}",
                f"{name}{FILE_NAME_SUFFIX}.json",
            )
    finally:
        output_dir.discard(staging_name)
