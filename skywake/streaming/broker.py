"""Run the three enrichment jobs against a message broker and an HTTP geocoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skywake.session import SETTING_PREFIX
from skywake.sources.geocoder import GeocodingService
from skywake.sources.tables import read_table
from skywake.sources.topics import FolderTopic, resolve_topic
from skywake.sources.workspace import new_run_folder
from skywake.streaming.address_job import Chain
from skywake.streaming.runner import Pace

BROKER_SETTING = SETTING_PREFIX + "broker"
GEOCODER_SETTING = SETTING_PREFIX + "geocoder_url"
REPLAY_SETTING = SETTING_PREFIX + "replay_to_broker"


def broker_topic_enrichers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start all three jobs, publish the position messages and return the enriched events.

    ``spark.skywake.broker`` and ``spark.skywake.geocoder_url`` configure the broker and geocoding
    service. They default to Parquet-backed topics and the stub geocoder.
    A real broker's input topic may have other consumers, so the table is replayed to it only if
    ``spark.skywake.replay_to_broker`` is true. Otherwise the jobs consume its live traffic.
    """
    run_dir = new_run_folder(spark, "broker")
    broker = spark.conf.get(BROKER_SETTING, f"{run_dir}/topics")
    geocoder = GeocodingService.at(spark.conf.get(GEOCODER_SETTING, None))
    pipeline = Chain.on_broker(broker, run_dir, geocoder)
    input_topic = resolve_topic(pipeline.velocity.source)
    should_replay = (
        broker.startswith(run_dir)
        or spark.conf.get(REPLAY_SETTING, "").lower() == "true"
    )
    if isinstance(input_topic, FolderTopic):
        input_topic.table(spark).folder.create()
    with pipeline.running(spark, Pace("100 milliseconds")) as queries:
        for query in queries:
            query.processAllAvailable()
        if should_replay:
            input_topic.publish(read_table(spark, sf_dir, "position_messages"), batch=0)
        for query in queries:
            query.processAllAvailable()
    return pipeline.enriched(spark)
