"""How far the sources of a language differ in their words, to find one that is not like the others.

1. *Vocabulary.* All terms found in at least ``min_docs`` documents of a language are kept, with no limit on their
   number. Tasks split texts a slice at a time and count the documents of each distinct term, Spark adds them up.
   Terms carry their language, so one pass serves all languages.
2. *Sums.* ``CountVectorizerModel`` turns the terms that a (language, source) group has equally often in a slice into one
   sparse vector, which counts that many times. The vectors of a group are added up: first within tasks, then
   between them. Counts stay whole numbers.
3. *Shares.* A term's share of its group is ``1 + floor(10**9 * (count + 5) / (total + 5 * terms))``, so a
   term that a source lacks has a small share too, the same for all such terms.
4. *Pairs.* Two sources differ by the sum of their shares' differences over all terms. Only terms
   that a source has are looked at: the difference is first taken as if both lacked every
   term, then corrected for the terms one of them has (there, equal counts count as one), and for those that
   both have.

Terms are runs of letters; only A to Z are lower-cased, and every character beyond ASCII counts as a letter. Null
text, lang and source count as empty text. Repeated rows count as often as they come, empty tables give an empty result,
ids play no part and further columns are ignored. The vocabulary is held by the driver and every
executor: that is how ``CountVectorizerModel`` works, and ``min_docs`` keeps it small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.terms import GROUP, documents_by_term, terms_by_group
from quayside.session import shared_dir


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """(counts, vocabulary): ``lang, source, index, count`` with one row of index -1 for each group, and ``lang, index, item``."""
    spark = docs.sparkSession
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = documents_by_term(filled).where(F.col("docs") >= min_docs).select("term").collect()
    # the vectorizer refuses an empty vocabulary, so a term that no text can have is always in it
    vocabulary = pd.DataFrame({"term": ["", *sorted(r["term"] for r in kept)]})
    model = CountVectorizerModel.from_vocabulary(vocabulary["term"].tolist(), inputCol="terms", outputCol="vector")
    vocabulary["index"] = np.arange(len(vocabulary), dtype=np.int32)
    split = vocabulary[vocabulary["term"] != ""]["term"].str.rsplit(" ", n=1)
    vocabulary = vocabulary.loc[split.index].assign(lang=split.str[0], item=split.str[1])[["lang", "index", "item"]]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table({"g": pa.StructArray.from_arrays([batch["lang"], batch["source"]], GROUP)})["g"].combine_chunks()
            rows = pd.MultiIndex.from_arrays([groups.field(c).to_pandas() for c in GROUP])
            group, names = rows.factorize()
            indices, values = batch["vector"].field("indices"), batch["vector"].field("values")
            sizes = indices.value_lengths().to_numpy()
            key = np.repeat(group.astype(np.int64), sizes) << 32 | indices.flatten().to_numpy()
            key, at = np.unique(key, return_inverse=True)
            count = np.bincount(at, values.flatten().to_numpy() * np.repeat(batch["times"].to_numpy(), sizes), len(key)).astype(np.int64)
            own = np.arange(len(names), dtype=np.int64)
            which = pa.array(np.concatenate([own, key >> 32]))
            lang, source = (pa.array(names.get_level_values(k), pa.string()).take(which) for k in (0, 1))
            index = np.concatenate([np.full(len(own), -1), key & 0xFFFFFFFF]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [lang, source, pa.array(index), pa.array(np.concatenate([np.zeros(len(own), np.int64), count]))],
                names=["lang", "source", "index", "count"])

    vectors = model.transform(terms_by_group(filled)).select("lang", "source", "times", "vector")
    counts = vectors.mapInArrow(summed, "lang string, source string, index int, count long").groupBy("lang", "source", "index").agg(
        F.sum("count").alias("count"))
    return counts.checkpoint(), spark.createDataFrame(vocabulary, "lang string, index int, item string")


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's share of its group in billionths, in whole numbers throughout."""
    wide = ((count + 5).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)"))
    return F.call_function("div", wide, (total + 5 * kept).cast("decimal(19,0)")) + 1


def _pairs_of_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms that both sources of a pair have: by how much their difference departs from the two one-sided ones."""
    for batch in batches:
        entries = batch["sources"].flatten()
        term = np.repeat(np.arange(len(batch)), batch["sources"].value_lengths().to_numpy())
        keys = [batch["lang"].take(pa.array(term)).to_pandas(), entries.field("source").to_pandas()]
        group, names = pd.MultiIndex.from_arrays(keys).factorize()
        has, lacks = (entries.field(c).to_numpy() for c in ("share", "without"))
        sums: dict[int, int] = {}
        at, step = np.arange(len(term)), 0
        while len(at):  # neighbours in the term's list of sources, then next but one, and so on
            step += 1
            at = at[at + step < len(term)]
            at = at[term[at] == term[at + step]]
            a, b = at, at + step
            more = (np.abs(has[a] - has[b]) - np.abs(has[a] - lacks[b]) - np.abs(lacks[a] - has[b]) + np.abs(lacks[a] - lacks[b]))
            pair, where = np.unique(np.minimum(group[a], group[b]) * len(names) + np.maximum(group[a], group[b]), return_inverse=True)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, where, more)
            for p, t in zip(pair.tolist(), total.tolist()):
                sums[p] = sums.get(p, 0) + t
        found = [(*names[p // len(names)], names[p % len(names)][1], t) for p, t in sums.items()]
        both = found + [(lang, b, a, t) for lang, a, b, t in found]
        yield pa.RecordBatch.from_pylist([dict(zip(_PAIR.names, r)) for r in both], _PAIR)


_PAIR = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("more", pa.int64())])


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair``: the other sources of the language, most different first. Part ``term``: the
    ``top`` terms that the source uses more than its language does. Equal values are ranked by item.
    """
    shared_dir(docs.sparkSession)
    counts, vocabulary = term_counts(docs, min_docs)
    used = counts.where("index >= 0")
    kept = used.groupBy("lang").agg(F.count_distinct("index").alias("kept"), F.sum("count").alias("lang_total"))
    groups = counts.groupBy(*GROUP).agg(F.sum("count").alias("total")).join(kept, "lang", "left").select(
        "lang", "source", "total", F.coalesce("kept", F.lit(0)).alias("kept"), "lang_total")
    none = F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept")))
    groups = groups.withColumn("without", none).checkpoint()
    measured = used.join(groups, GROUP).withColumn("share", share(F.col("count"), F.col("total"), F.col("kept")))

    by_term = measured.groupBy("lang", "index").agg(
        F.collect_list(F.struct("source", "share", "without")).alias("sources"),
        share(F.sum("count"), F.first("lang_total"), F.first("kept")).alias("usual"))
    common = by_term.select("lang", "sources").mapInArrow(_pairs_of_terms, "lang string, source string, item string, more long")

    other = groups.select("lang", F.col("source").alias("item"), F.col("without").alias("item_without"))
    apart = F.abs(F.col("without") - F.col("item_without"))
    # terms with equal counts in a source have equal shares
    alike = measured.groupBy("lang", "source", "share", "without").agg(F.count(F.lit(1)).alias("times"))
    one_sided = alike.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * (F.abs(F.col("share") - F.col("item_without")) - apart)).alias("more"))
    mirrored = one_sided.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "more")
    bare = groups.join(other, "lang").where("source != item").select(
        "lang", "source", "item", F.coalesce(F.col("kept") * apart, F.lit(0)).alias("more"))
    pairs = bare.union(one_sided).union(mirrored).union(common).groupBy("lang", "source", "item").agg(F.sum("more").alias("value"))

    typical = by_term.select("lang", "index", "usual", F.explode("sources").alias("own")).where("own.share > usual")
    words = typical.join(vocabulary.drop("lang"), "index").select(
        "lang", "own.source", "item", (F.col("own.share") - F.col("usual")).alias("value"))

    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(words, "term").where(F.col("rank") <= top))
