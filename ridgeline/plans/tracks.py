"""Music tracks: playlist listings flattened and joined to track metadata and
audio features, normalised into track, feature and artist tables, then
scaled, projected onto two principal components and clustered.

Listed items join metadata and features by track id. A very popular track can
be listed far more often than others; the joins are plain equi-joins so
adaptive execution splits such a hot key's partition across tasks instead of
letting one task produce all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.graph import chains
from ridgeline.operators.ml import (
    assign_clusters,
    drop_null_features,
    fit_kmeans,
    kmeans_elbow,
    principal_axes,
    project,
    standardize,
)
from ridgeline.operators.neighbours import nearest_rows
from ridgeline.operators.windows import dense_index
from ridgeline.session import configure, ensure_checkpoint_dir, read_table, run_dir
from ridgeline.sinks.files import csv_with_header
from ridgeline.sources.files import read_csv_header
from ridgeline.sources.jdbc import write_jdbc_typed

# Audio feature columns of the wide rows, in output order.
AUDIO_FEATURES = [
    "danceability", "acousticness", "energy", "instrumentalness", "liveness", "loudness", "speechiness", "tempo",
]
WIDE_COLUMNS = [
    "id", "name", "album", "artist", "release_date", "length", "popularity", *AUDIO_FEATURES, "time_signature",
]
# Columns of the feature table used for clustering.
FEATURE_COLUMNS = ["length", "popularity", "danceability", "acousticness", "energy", "liveness", "speechiness", "tempo"]
TRACK_COLUMNS = ["id", "name", "album", "release_date", "artist_id"]

CLUSTERS = 3
RESTARTS = 10
MAX_ITER = 300
SEED = 0
ELBOW_KS = list(range(1, 11))


def listed_items(pages: DataFrame) -> DataFrame:
    """Track ids of every listed item whose track is present; repeats kept."""
    items = pages.select(F.explode("items").alias("item"))
    return items.where(F.col("item.track").isNotNull()).select(F.col("item.track.id").alias("id"))


def wide_tracks(items: DataFrame, docs: DataFrame, features: DataFrame) -> DataFrame:
    """One wide row per listed item with metadata and audio features.

    Exact repeated documents or feature rows count once; items lacking either
    are left out. The artist is the album's first artist.
    """
    meta = docs.distinct().select(
        "id",
        "name",
        F.col("album.name").alias("album"),
        F.get(F.col("album.artists"), 0).getField("name").alias("artist"),
        F.col("album.release_date").alias("release_date"),
        F.col("duration_ms").alias("length"),
        "popularity",
    )
    audio = features.distinct().select("id", *AUDIO_FEATURES, "time_signature")
    return items.join(meta, "id", "inner").join(audio, "id", "inner").select(*WIDE_COLUMNS)


def collected(spark: SparkSession, root: str) -> DataFrame:
    """Wide track rows from the three source tables."""
    configure(spark)
    return wide_tracks(
        listed_items(read_table(spark, root, "playlist_pages")),
        read_table(spark, root, "track_docs"),
        read_table(spark, root, "audio_features"),
    )


def feature_table(rows: DataFrame) -> DataFrame:
    """Track id and the eight clustering features as doubles."""
    return rows.select("id", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])


def normalize(wide: DataFrame) -> dict[str, DataFrame]:
    """Split de-duplicated wide rows into track, feature and artist tables.

    Artists get dense ids from 0 in code-point order of their names. The
    de-duplicated rows feed six writes (three exports, three tables), so they
    are checkpointed once rather than re-joined for each write.
    """
    ensure_checkpoint_dir(wide.sparkSession)
    rows = wide.distinct().checkpoint(eager=True)
    artists = dense_index(rows, "artist", "artist_id")
    tracks = rows.join(artists, "artist", "left").select(*TRACK_COLUMNS)
    return {"tracks": tracks, "features": feature_table(rows), "artists": artists.select("artist_id", "artist")}


def export_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Export each table as CSV with a header and no index column."""
    for name, df in tables.items():
        csv_with_header(df, f"{folder}/{name}")


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Store each table as a typed Parquet table (the database tables' stand-in)."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")


# Database table name and column types for each normalised table (Spark SQL
# type names; a SQL Server dialect maps DOUBLE to float).
SQL_TABLES = {
    "tracks": (
        "TrackDataSQL",
        "id VARCHAR(200), name VARCHAR(100), album VARCHAR(100), release_date VARCHAR(100), artist_id INT",
    ),
    "features": (
        "TrackFeaturesSQL",
        "id VARCHAR(200), length DOUBLE, popularity DOUBLE, danceability DOUBLE, acousticness DOUBLE, "
        "energy DOUBLE, liveness DOUBLE, speechiness DOUBLE, tempo DOUBLE",
    ),
    "artists": ("ArtistDataSQL", "artist_id INT, artist VARCHAR(200)"),
}


def write_sql_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None) -> None:
    """Write the normalised tables to a SQL database with their declared column types."""
    for name, df in tables.items():
        table, column_types = SQL_TABLES[name]
        write_jdbc_typed(df, url, table, column_types, properties)


def profiles(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Each playlist, followed from its first page to its last, with its pages, tracks and playing time.

    A playlist begins at a page that no other page names as its next one, and is
    ``complete`` if it ends at a page without a next one. Of a track with several durations the greatest counts.
    """
    named = pages.select(F.col("next").alias("page_url")).dropna().distinct()
    links = pages.select(F.col("page_url").alias("node"), F.col("next").alias("page_url")).join(named.join(pages.select("page_url"), "page_url"), "page_url")
    starts = pages.join(named, "page_url", "left_anti").select(F.col("page_url").alias("node"))
    listed = chains(links.withColumnRenamed("page_url", "next"), starts).withColumnRenamed("node", "page_url")

    parts = listed.join(pages.select("page_url", "next", F.transform("items", lambda i: i["track"]["id"]).alias("ids")), "page_url")
    ends = parts.groupBy("start").agg(F.count(F.lit(1)).alias("pages"), F.max(F.col("next").isNull()).alias("complete"))
    ids = parts.select("start", F.explode("ids").alias("id")).where("id is not null").groupBy("start", "id").agg(F.count(F.lit(1)).alias("n"))
    known = docs.groupBy("id").agg(F.max("duration_ms").alias("duration_ms"), F.lit(True).alias("known"))
    tracks = ids.join(known, "id", "left").groupBy("start").agg(
        F.sum("n").alias("items"), F.count(F.lit(1)).alias("tracks"), F.count_if(F.col("known").isNull()).alias("unknown"), F.sum("duration_ms").alias("duration_ms")
    )
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("items", "tracks", "unknown", "duration_ms")]
    return ends.join(tracks, "start", "left").select(F.col("start").alias("playlist"), "pages", "complete", *sums)


def playlist_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Pages, tracks, repeats, unknown tracks and playing time of every playlist."""
    return profiles(read_table(spark, root, "playlist_pages"), read_table(spark, root, "track_docs"))


def tracks_collect(spark: SparkSession, root: str) -> DataFrame:
    """Wide track rows, exported as CSV; returns the rows."""
    wide = collected(spark, root)
    export_tables({"tracks_wide": wide}, run_dir(spark, "tracks_collect"))
    return wide


def tracks_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Track, feature and artist tables, exported and stored; returns the stored track table."""
    tables = normalize(collected(spark, root))
    base = run_dir(spark, "tracks_normalize")
    export_tables(tables, base + "/csv")
    write_tables(tables, base + "/tables")
    return spark.read.parquet(base + "/tables/tracks")


def reloaded(wide: DataFrame, path: str) -> DataFrame:
    """The distinct wide rows after a trip through a CSV export at ``path``.

    Empty text and NaN come back as null.
    """
    csv_with_header(wide, path)
    rows = read_csv_header(wide.sparkSession, path, wide.schema)
    missing = {"string": lambda c: F.nullif(F.col(c), F.lit("")), "double": lambda c: F.nanvl(F.col(c), F.lit(None).cast("double"))}
    return rows.select(*(missing.get(kind, F.col)(c).alias(c) for c, kind in rows.dtypes)).distinct()


def tracks_csv_reload(spark: SparkSession, root: str) -> DataFrame:
    """The tracks flow through its CSV export: the reloaded rows, from which the tables are stored."""
    base = run_dir(spark, "tracks_csv_reload")
    reloaded(collected(spark, root), base + "/tracks_wide").write.parquet(base + "/reloaded")
    rows = spark.read.parquet(base + "/reloaded")
    write_tables(normalize(rows), base + "/tables")
    return rows


def artist_label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Dense artist ids in code-point order of the names."""
    return dense_index(collected(spark, root), "artist", "artist_id").select("artist", "artist_id")


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feature table without rows holding a null feature.

    Scaling, projection and clustering each pass over these rows several
    times, so they are checkpointed once instead of re-deriving them from the
    listings on every pass.
    """
    ensure_checkpoint_dir(spark)
    rows = drop_null_features(feature_table(collected(spark, root).distinct()), FEATURE_COLUMNS)
    return rows.checkpoint(eager=True)


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the eight columns z-scored."""
    return standardize(feature_rows(spark, root), FEATURE_COLUMNS, keep=["id"])


def track_feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Track id and the eight z-scored feature columns."""
    return scaled_features(spark, root)


def with_components(scaled: DataFrame) -> DataFrame:
    """Scaled rows plus ``PCA1`` and ``PCA2``."""
    axes = principal_axes(scaled, FEATURE_COLUMNS, 2)
    return scaled.select("*", *project(scaled, FEATURE_COLUMNS, axes, ["PCA1", "PCA2"]))


def track_feature_pca(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row projected onto the first two principal axes."""
    return with_components(scaled_features(spark, root)).select("id", "PCA1", "PCA2")


def clustered(scaled: DataFrame) -> DataFrame:
    """Scaled rows with their k-means cluster (fitted on the scaled features)."""
    model = fit_kmeans(scaled, FEATURE_COLUMNS, CLUSTERS, MAX_ITER, RESTARTS, SEED)
    return assign_clusters(model, scaled, FEATURE_COLUMNS, "id")


def track_kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row's k-means cluster (k = 3, best of 10 restarts)."""
    return clustered(scaled_features(spark, root)).select("id", "cluster")


def track_kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """Clustering cost per candidate number of clusters."""
    costs = kmeans_elbow(scaled_features(spark, root), FEATURE_COLUMNS, ELBOW_KS, "id", SEED)
    return spark.createDataFrame(costs, "k int, cost double")


SIMILAR = 10


def similar_tracks(scaled: DataFrame, n: int = SIMILAR) -> DataFrame:
    """The ``n`` tracks closest to each in scaled features; a track with several rows counts with its smallest."""
    one = scaled.groupBy("id").agg(F.min(F.struct(*FEATURE_COLUMNS)).alias("_row")).where("id is not null")
    return nearest_rows(one.select("id", "_row.*"), "id", FEATURE_COLUMNS, n)


def track_similar(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommendations for every track: those closest to it in audio character."""
    return similar_tracks(scaled_features(spark, root))


def clustering_job(features: DataFrame) -> DataFrame:
    """Unscaled features with ``PCA1``, ``PCA2`` and ``cluster`` per feature row.

    The unscaled values ride along in each row, so rows sharing an id are
    never matched to each other's results.
    """
    raw = [F.col(c).alias("_raw_" + c) for c in FEATURE_COLUMNS]
    carried = features.select("id", *raw, *FEATURE_COLUMNS)
    keep = ["id", *["_raw_" + c for c in FEATURE_COLUMNS]]
    scaled = standardize(carried, FEATURE_COLUMNS, keep=keep)
    labelled = clustered(with_components(scaled))
    return labelled.select(
        "id", *[F.col("_raw_" + c).alias(c) for c in FEATURE_COLUMNS], "PCA1", "PCA2", "cluster"
    )


def tracks_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Scale, project and cluster the feature rows; stores and returns the clustered table."""
    path = run_dir(spark, "tracks_clustering") + "/clustered"
    clustering_job(feature_rows(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def track_cluster_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (PCA1, PCA2, cluster) points behind the scatter plot."""
    labelled = clustered(with_components(scaled_features(spark, root)))
    return labelled.select("PCA1", "PCA2", "cluster").distinct()




_WIDE_SQL = (
    "WITH items AS (SELECT i.track.id AS id FROM (SELECT unnest(items) AS i FROM playlist_pages) WHERE i.track IS NOT NULL), "
    "meta AS (SELECT DISTINCT id, name, album.name AS album, album.artists[1].name AS artist, "
    "album.release_date AS release_date, duration_ms AS length, popularity FROM (SELECT DISTINCT * FROM track_docs)), "
    "audio AS (SELECT DISTINCT id, " + ", ".join(AUDIO_FEATURES) + ", time_signature FROM audio_features), "
    "wide AS (SELECT items.id, name, album, artist, release_date, length, popularity, "
    + ", ".join(AUDIO_FEATURES)
    + ", time_signature FROM items JOIN meta ON items.id = meta.id JOIN audio ON items.id = audio.id) "
)
TRACKS_COLLECT_SQL = _WIDE_SQL + "SELECT * FROM wide"
ARTIST_LABEL_ENCODE_SQL = (
    _WIDE_SQL + "SELECT artist, CAST(row_number() OVER (ORDER BY artist) - 1 AS INTEGER) AS artist_id "
    "FROM (SELECT DISTINCT artist FROM wide WHERE artist IS NOT NULL)"
)
TRACKS_NORMALIZE_SQL = (
    _WIDE_SQL + ", ids AS (" + ARTIST_LABEL_ENCODE_SQL[len(_WIDE_SQL):] + ") "
    "SELECT w.id, w.name, w.album, w.release_date, ids.artist_id FROM (SELECT DISTINCT * FROM wide) w "
    "LEFT JOIN ids ON w.artist = ids.artist"
)
TRACK_FEATURE_STANDARDIZE_SQL = (
    _WIDE_SQL + ", f AS (SELECT DISTINCT * FROM wide), fr AS (SELECT id, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)
    + " FROM f WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS)
    + ") SELECT id, "
    + ", ".join(
        f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in FEATURE_COLUMNS
    )
    + " FROM fr"
)
TRACKS_CSV_RELOAD_SQL = (
    _WIDE_SQL + "SELECT DISTINCT "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in WIDE_COLUMNS[:5])
    + ", length, popularity, "
    + ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in AUDIO_FEATURES)
    + ", time_signature FROM wide"
)
PLAYLIST_PROFILES_SQL = """
WITH RECURSIVE walk(playlist, page_url, next) AS (
  SELECT page_url, page_url, next FROM playlist_pages WHERE page_url NOT IN (SELECT next FROM playlist_pages WHERE next IS NOT NULL)
  UNION
  SELECT w.playlist, p.page_url, p.next FROM walk w JOIN playlist_pages p ON w.next = p.page_url
), ends AS (
  SELECT playlist, count(*) AS pages, bool_or(next IS NULL) AS complete FROM walk GROUP BY 1
), ids AS (
  SELECT playlist, id, count(*) AS n FROM (
    SELECT w.playlist, unnest(p.items).track.id AS id FROM walk w JOIN playlist_pages p USING (page_url)
  ) WHERE id IS NOT NULL GROUP BY 1, 2
), known AS (SELECT id, max(duration_ms) AS d, true AS known FROM track_docs GROUP BY 1
), sums AS (
  SELECT playlist, CAST(sum(n) AS BIGINT) AS items, count(*) AS tracks, count(*) FILTER (WHERE known IS NULL) AS unknown,
         CAST(coalesce(sum(d), 0) AS BIGINT) AS duration_ms
  FROM ids LEFT JOIN known USING (id) GROUP BY 1
)
SELECT playlist, pages, complete, coalesce(items, 0), coalesce(tracks, 0), coalesce(unknown, 0), coalesce(duration_ms, 0)
FROM ends LEFT JOIN sums USING (playlist)
"""
