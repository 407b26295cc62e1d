"""Run the matcher, archiver and notifier as one pipeline, connected by the match topic."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from swapmeet.operators.notifications import explode_sides
from swapmeet.sources.archive import Archive
from swapmeet.sources.topics import Topic
from swapmeet.streaming.archiver import start_archiver
from swapmeet.streaming.matcher import Matcher
from swapmeet.streaming.notifier import Notifier
from swapmeet.streaming.runner import RunSettings, await_queries


class ServicePipeline:
    """A matcher, plus an archiver and a notifier that consume its topic and write to its folder.

    Each service has its own checkpoint, so it can stop and resume independently. On its first run, a consumer
    starts at the earliest offset, so it also receives the matches published before it started.
    """

    def __init__(self, offer_topic: Topic, matcher: Matcher, settings: RunSettings):
        self.spark = matcher.spark
        self.offer_topic = offer_topic
        self.settings = settings
        self.matcher = matcher
        self.match_topic = matcher.sink.from_beginning()
        self.archive = Archive(f"{matcher.folder}/archive")
        self.notifier = Notifier(matcher.spark, matcher.folder)

    def start_matcher(self) -> StreamingQuery:
        return self.matcher.start(
            self.offer_topic, settings=self.settings.for_service("matcher")
        )

    def start_archiver(self) -> StreamingQuery:
        return start_archiver(
            self.spark,
            self.match_topic,
            self.archive,
            self.settings.for_service("archiver"),
        )

    def start_notifier(self) -> StreamingQuery:
        return self.notifier.start(
            self.match_topic, settings=self.settings.for_service("notifier")
        )

    def run(self) -> None:
        """Run all services until one fails, the run is interrupted or, in drain mode, all input is consumed."""
        if self.settings.drain:
            _run_services(self.start_matcher)
            _run_services(self.start_archiver, self.start_notifier)
        else:
            _run_services(self.start_archiver, self.start_notifier, self.start_matcher)

    def tally(self) -> DataFrame:
        """Count archived match sides, queued emails and rejected emails per recipient."""
        outputs = {
            "archived_sides": explode_sides(
                self.archive.read(self.spark), recipient="{own}Email"
            ),
            "queued": self.notifier.outbox.read(),
            "rejected": self.notifier.rejects.read(),
        }
        labelled_dfs = [
            df.select("recipient", lit(name).alias("output"))
            for name, df in outputs.items()
        ]
        counts = [count_if(col("output") == name).alias(name) for name in outputs]
        return reduce(DataFrame.union, labelled_dfs).groupBy("recipient").agg(*counts)


def _run_services(*start_functions: Callable[[], StreamingQuery]) -> None:
    """Start the services and await termination. If one fails to start, stop those already running."""
    with ExitStack() as cleanup:
        queries = []
        for start in start_functions:
            queries.append(start())
            cleanup.callback(queries[-1].stop)
        await_queries(*queries)
