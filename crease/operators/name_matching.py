"""Match misspelt names to a list of names by edit distance, without comparing all pairs.

A listed name is cut into three parts. Two edits leave at least one part whole, and move it by two places
at most, so a misspelt name holds one of the parts near its place. Names meet on those parts alone, and only
pairs that meet have their distance computed. No name within the distance is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
PARTS = MOST_EDITS + 1


def plain(name: Column | str) -> Column:
    """The form in which names are compared: lower case, without spaces around; accents stay."""
    return F.lower(F.trim(name))


def _part(text: Column, length: Column, k: int, shift: int = 0) -> Column:
    """Part ``k`` of a name of ``length`` characters as a key, read ``shift`` places further on.

    NULL where the shifted part would not lie inside the text.
    """
    start, end = F.floor(length * k / PARTS).cast("int"), F.floor(length * (k + 1) / PARTS).cast("int")
    inside = (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.struct(length.alias("length"), F.lit(k).alias("k"), F.substring(text, start + shift + 1, end - start).alias("part")))


def nearest_names(written: DataFrame, listed: DataFrame) -> DataFrame:
    """For each distinct ``written(written_name)``, the nearest names of ``listed(player_id, player_name)``.

    One row per player whose name is nearest, if at most two edits away: namesakes and equally near names all
    count, and repeated rows count once. A name without any such player has one row of NULLs. NULL names
    are left out on both sides.
    """
    written = written.where("written_name IS NOT NULL").select("written_name", plain("written_name").alias("own")).distinct()
    listed = listed.where("player_name IS NOT NULL").select("player_id", "player_name", plain("player_name").alias("name")).distinct()
    names, owns = listed.select("name").distinct(), written.select("own").distinct()
    parts = names.select("name", F.explode(F.array(*[_part(F.col("name"), F.length("name"), k) for k in range(PARTS)])).alias("key"))
    shifts = range(-MOST_EDITS, MOST_EDITS + 1)
    tried = [_part(F.col("own"), F.length("own") + more, k, shift) for more in shifts for k in range(PARTS) for shift in shifts]
    meant = owns.select("own", F.explode(F.array_distinct(F.array_compact(F.array(*tried)))).alias("key"))
    pairs = meant.join(parts, "key").select("own", "name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("own", "name", MOST_EDITS)).where("distance >= 0")
    least = near.groupBy("own").agg(F.min("distance").alias("distance"))
    found = near.join(least, ["own", "distance"]).join(listed, "name")
    return written.join(found, "own", "left").select("written_name", "player_id", "player_name", "distance")
