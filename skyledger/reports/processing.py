"""Reports on image processing sessions and their input frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from skyledger.catalog.selections import usable_light_frames, with_time
from skyledger.functions.frames import LIGHT, is_rejected, is_type
from skyledger.functions.numbers import sum_or_zero
from skyledger.functions.times import from_epoch_seconds
from skyledger.operators.components import with_connected_components, with_first_holder
from skyledger.operators.skew import lookup_join, with_group_aggregates
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows


def read_sessions(archive: Archive) -> DataFrame:
    return archive.read("process_log").withColumnRenamed("id", "session_id")


def read_links(archive: Archive) -> DataFrame:
    """Return the distinct (`session_id`, `image_id`) pairs in the processing log."""
    links = archive.read("process_log_files").select("session_id", "image_id")
    return checkpoint_rows(links.distinct())


def read_known_session_links(archive: Archive) -> DataFrame:
    session_ids = read_sessions(archive).select("session_id")
    return lookup_join(
        read_links(archive), session_ids, ["session_id"], "inner", ["image_id"]
    )


def process_session_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarise frame usage per processing session, including missing and rejected frames."""
    archive = Archive(spark, data_dir, work_dir)
    frames = archive.catalog().select(
        col("id").alias("image_id"),
        is_rejected().alias("rejected"),
        when(is_type(LIGHT), col("exposure")).alias("light_exposure"),
    )
    joined = lookup_join(
        read_links(archive), frames, ["image_id"], spread_by=["session_id"]
    )
    metrics = {
        "n_frames": count("rejected"),
        "n_dangling": count_if(col("rejected").isNull()),
        "n_rejected": count_if("rejected"),
        "light_exposure": F.sum("light_exposure"),
    }
    usage = joined.groupBy("session_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    created_at = from_epoch_seconds(col("create_date")).alias("created_at")
    sessions = read_sessions(archive).select("session_id", "session_name", created_at)
    return sessions.join(usage, "session_id", "left").fillna(0, list(metrics))


def unprocessed_lights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarise usable light frames not yet used by any session, per target and filter."""
    archive = Archive(spark, data_dir, work_dir)
    used_ids = (
        read_known_session_links(archive).select(col("image_id").alias("id")).distinct()
    )
    unprocessed = with_time(usable_light_frames(archive.catalog())).join(
        used_ids, "id", "anti"
    )
    return unprocessed.groupBy("object_name", "filter_name").agg(
        count("*").alias("n"),
        sum_or_zero("exposure").alias("total_exposure"),
        F.max("night").alias("last_night"),
    )


def process_session_families(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group sessions into connected components by shared images, for archiving together."""
    archive = Archive(spark, data_dir, work_dir)
    links = checkpoint_rows(read_known_session_links(archive))
    # Attribute each image to the first session that used it, so it counts once per component.
    edges = checkpoint_rows(
        with_first_holder(links, "session_id", "image_id")
        .groupBy("session_id", "first_holder")
        .agg(count("*").alias("n_shared"))
    )
    self_edges = edges.filter(col("session_id") == col("first_holder"))
    sessions = (
        read_sessions(archive)
        .select("session_id")
        .join(self_edges, "session_id", "left")
    )
    members = with_connected_components(
        sessions, "session_id", edges.drop("n_shared"), "family_id"
    )
    families = with_group_aggregates(
        checkpoint_rows(members),
        ["family_id"],
        ["session_id"],
        n_sessions=count("*"),
        n_images=sum_or_zero("n_shared"),
    )
    return families.select("session_id", "family_id", "n_sessions", "n_images")
