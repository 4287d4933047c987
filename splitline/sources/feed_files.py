"""Read and write the result and split feeds, partitioned by race and year, with a separate schema per race."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from splitline.races import RACES, RaceConfig
from splitline.session import run_concurrently
from splitline.sources import schemas
from splitline.sources.output import (
    BY_RACE_AND_YEAR,
    OutputStore,
    edition_partition_filter,
)
from splitline.sources.tables import Edition, filter_by_editions


@dataclass(frozen=True)
class FeedFiles:
    """A feed dataset, defined by its output subfolder and its fields for each race."""

    name: str
    fields_of: Callable[[RaceConfig], tuple[str, ...]]

    def write(
        self,
        df: DataFrame,
        editions: Sequence[Edition],
        output: OutputStore,
        file_format: str = "csv",
    ) -> None:
        """Overwrite the given editions' partitions. Races that share a schema are written together."""
        editions_by_fields = defaultdict(list)
        for race in RACES:
            editions_by_fields[self.fields_of(race)] += [
                edition for edition in editions if edition.race == race.name
            ]

        def write_group(fields: tuple[str, ...], group: list[Edition]) -> None:
            feed_df = filter_by_editions(df, group).select(*fields, *BY_RACE_AND_YEAR)
            output.write_editions(feed_df, self.name, group, file_format=file_format)

        writes = [
            partial(write_group, fields, group)
            for fields, group in editions_by_fields.items()
            if group
        ]
        run_concurrently(output.spark, writes)

    def read(
        self, editions: Sequence[Edition], output: OutputStore, file_format: str = "csv"
    ) -> DataFrame:
        """Read the given editions with feed fields as strings. Missing and empty fields are null."""

        def read_race(race: RaceConfig) -> DataFrame:
            string_fields = [
                StructField(field, StringType()) for field in self.fields_of(race)
            ]
            schema = StructType([*string_fields, schemas.EDITIONS["race_year"]])
            df = output.read(f"{self.name}/race={race.name}", schema, file_format)
            return df.replace("", None).withColumn("race", lit(race.name))

        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            map(read_race, RACES),
        )
        return combined_df.filter(edition_partition_filter(editions))


RESULT_FEED = FeedFiles("result_feed", lambda race: race.result_fields)
SPLIT_FEED = FeedFiles("split_feed", lambda race: race.split_fields)
