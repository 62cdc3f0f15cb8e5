"""Employers that their tax ids tie together, or that mix several tax ids.

An employer key and a tax id are linked when a filing holds both. Linked keys and tax ids, over any number
of links, form a group; groups of more than one key or tax id show where names may be merged or split wrongly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from visaledger.session import new_run_folder


def written(rows: DataFrame, label: str) -> DataFrame:
    """The rows, read back from the shared work folder, so that nothing before them runs again."""
    path = new_run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hung_on_least(links: DataFrame) -> DataFrame:
    """Links (a, b) with every b moved to the smallest b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def linked_groups(links: DataFrame) -> DataFrame:
    """Columns node and root: the smallest node that links (a, b) reach, for each node that is not the smallest itself.

    Every round hangs the larger neighbours of each node on its smallest one, and then the smaller neighbours, until
    all links point at a root. Rounds grow with the logarithm of the longest chain, and each is written out.
    """
    down = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "identity-links")
    before = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hung_on_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = hung_on_least(larger)
        down = written(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                       .unionByName(smaller.select("a", F.col("least").alias("b"))).distinct(), "identity-links")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def employer_identities(staged: DataFrame) -> DataFrame:
    """One row for each group of more than one employer key or tax id: its keys, tax ids and number of cases.

    A tax id is the digits of ``employer_fein``; rows without a key or a digit link nothing. Most keys have one
    tax id that no other key has. They are complete and leave before any group is searched. A tax id that very many
    keys share is reduced to one smallest key before it meets them.
    """
    rows = staged.select("case_number", "employer_key", F.regexp_replace("employer_fein", "[^0-9]", "").alias("tax_id")) \
        .where("employer_key is not null and tax_id <> ''").distinct()
    pairs = written(rows.select("employer_key", "tax_id").distinct(), "identity-pairs")
    shared = pairs.groupBy("tax_id").count().where("count > 1").select("tax_id")
    mixed = pairs.groupBy("employer_key").count().where("count > 1").select("employer_key")
    open_ = pairs.join(shared, "tax_id", "left_semi").unionByName(pairs.join(mixed, "employer_key", "left_semi").select("tax_id", "employer_key"))
    # Keys sort before tax ids, so a group's root is its smallest key.
    key, tax = F.concat(F.lit("k"), "employer_key"), F.concat(F.lit("t"), "tax_id")
    found = linked_groups(open_.select(key.alias("a"), tax.alias("b")))
    found = written(found.unionByName(found.select(F.col("root").alias("node"), "root").distinct()), "identity-groups")
    name = F.substr("node", F.lit(2))
    listed = lambda kind: F.array_sort(F.collect_list(F.when(F.startswith("node", F.lit(kind)), name)))
    groups = found.groupBy("root").agg(listed("k").alias("employer_keys"), listed("t").alias("tax_ids"))
    cases = rows.select("case_number", key.alias("node")).distinct().join(found, "node") \
        .groupBy("root").agg(F.count_distinct("case_number").alias("cases"))
    return groups.join(cases, "root").select(F.substr("root", F.lit(2)).alias("group_key"), "employer_keys", "tax_ids", "cases")
