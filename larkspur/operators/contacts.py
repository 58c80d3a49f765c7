"""Whom to write to next: people who share contacts with a user.

Two users are contacts if a thread holds both.  Counting shared contacts means
walking from each user over a contact to that one's contacts, which is
quadratic in the number of people a busy account knows.  Such accounts (hubs)
are therefore not walked over.  Users who know the same hubs form a class; any
two members of two classes share the same number of hubs, so each user only
needs the first few members of each class, in uid order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.positions import with_position

# An account with more contacts than this is a hub.
HUB_CONTACTS = 1000


def contact_links(threads: DataFrame, hub_contacts: int = HUB_CONTACTS) -> DataFrame:
    """(uid, contact, uid_hub, contact_hub): each pair of contacts in both directions, and which of the two are hubs."""
    both = F.array(F.struct(F.col("uid1").alias("uid"), F.col("uid2").alias("contact")),
                   F.struct(F.col("uid2").alias("uid"), F.col("uid1").alias("contact")))
    links = threads.where("uid1 != uid2").select(F.inline(both)).distinct()
    hubs = links.groupBy("uid").count().where(F.col("count") > hub_contacts).select("uid", F.lit(True).alias("hub"))
    return (links.join(hubs.toDF("uid", "uid_hub"), "uid", "left").join(hubs.toDF("contact", "contact_hub"), "contact", "left")
            .select("uid", "contact", F.coalesce("uid_hub", F.lit(False)).alias("uid_hub"),
                    F.coalesce("contact_hub", F.lit(False)).alias("contact_hub")))


def _over_people(links: DataFrame, known_hubs: DataFrame) -> DataFrame:
    """(uid, suggested_uid, common) of all who share a contact that isn't a hub.

    Hubs themselves are few, so their own contacts are walked over whoever they are.
    """
    onward = links.select(F.col("uid").alias("contact"), F.col("contact").alias("suggested_uid"))
    met = (links.where("uid_hub OR NOT contact_hub").select("uid", "contact").join(onward, "contact")
           .where("uid != suggested_uid").groupBy("uid", "suggested_uid").agg(F.count(F.lit(1)).alias("met")))
    mine = known_hubs.where("NOT uid_hub").select("uid", F.col("hubs").alias("mine"))
    theirs = known_hubs.select(F.col("uid").alias("suggested_uid"), F.col("hubs").alias("theirs"))
    shared = F.coalesce(F.size(F.array_intersect("mine", "theirs")), F.lit(0))
    return (met.join(mine, "uid", "left").join(theirs, "suggested_uid", "left")
            .select("uid", "suggested_uid", (F.col("met") + F.greatest(shared, F.lit(0))).alias("common")))


def _over_hubs(links: DataFrame, known_hubs: DataFrame, most: int) -> DataFrame:
    """(uid, suggested_uid, common): from each class that shares hubs with a user, the first ``most`` who aren't contacts."""
    members = with_position(known_hubs, ["uid"], group=["hubs"])
    askers = members.where("NOT uid_hub")
    sizes = members.groupBy("hubs").agg(F.count(F.lit(1)).alias("size"))
    asking = askers.select("hubs").distinct().select(F.col("hubs").alias("mine"), F.explode("hubs").alias("hub"))
    pairs = (asking.join(sizes.select(F.col("hubs").alias("theirs"), "size", F.explode("hubs").alias("hub")), "hub")
             .groupBy("mine", "theirs", "size").agg(F.count(F.lit(1)).alias("common")))
    # Places of a class that a user can't be offered: contacts and the user. An asker isn't a hub, so these are few.
    away = (links.where("NOT uid_hub").select("uid", "contact")
            .unionByName(askers.select("uid", F.col("uid").alias("contact")))
            .join(members.select(F.col("uid").alias("contact"), F.col("hubs").alias("theirs"), "position"), "contact")
            .groupBy("uid", "theirs").agg(F.collect_list("position").alias("away")))
    offered = (askers.select("uid", F.col("hubs").alias("mine")).join(pairs, "mine").join(away, ["uid", "theirs"], "left")
               .withColumn("away", F.coalesce("away", F.array().cast("array<bigint>"))))
    first = F.sequence(F.lit(1).cast("bigint"), F.least("size", F.size("away") + F.lit(most)))
    return (offered.select("uid", F.col("theirs").alias("hubs"), "common",
                           F.explode(F.slice(F.array_except(first, "away"), 1, most)).alias("position"))
            .join(members.select("hubs", "position", F.col("uid").alias("suggested_uid")), ["hubs", "position"])
            .select("uid", "suggested_uid", "common"))


def suggest_contacts(links: DataFrame, users: DataFrame, most: int = 10) -> DataFrame:
    """(uid, suggested_uid, common, rank): up to ``most`` users who share the most contacts with each user.

    ``links`` is the stored result of :func:`contact_links`, which is read
    several times.  Contacts are never suggested, nor is anybody missing from
    ``users``.  Equal counts are ranked by uid.  The counts are exact: someone
    who shares only hubs with a user and isn't among the first of a class comes
    after ``most`` others of that class.
    """
    known = users.select("uid").where("uid IS NOT NULL").distinct()
    known_hubs = (links.where("contact_hub").groupBy("uid", "uid_hub").agg(F.sort_array(F.collect_list("contact")).alias("hubs"))
                  .join(known, "uid", "left_semi"))
    order = Window.partitionBy("uid").orderBy(F.desc("common"), "suggested_uid")
    return (_over_people(links, known_hubs).unionByName(_over_hubs(links, known_hubs, most))
            .join(links.select("uid", F.col("contact").alias("suggested_uid")), ["uid", "suggested_uid"], "left_anti")
            .join(known, "uid", "left_semi").join(known.withColumnRenamed("uid", "suggested_uid"), "suggested_uid", "left_semi")
            .groupBy("uid", "suggested_uid").agg(F.max("common").cast("bigint").alias("common"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("uid", "suggested_uid", "common", "rank"))
