"""Text quality from a document's own evidence and from where it comes from.

A classifier over the shape of a text gives each document its evidence. Grouped
sums of these give every host, and every path below it, a posterior mean that
leans on the level above as long as the site has few documents. The document's
final probability joins its evidence with its site's posterior.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.llm.ranges import free_name
from salesframe.session import reliable_checkpoint


def shape(text: Column) -> dict[str, Column]:
    """Shares that tell prose from lists, shouting, repetition and symbols; 0 for an empty text."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.filter(F.split(text, r"\s+"), lambda w: w != ""), F.split(text, r"\n")
    count = F.greatest(F.size(words), F.lit(1))
    characters = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / characters

    return {
        "letters": share(r"[^\p{L}]+"), "capitals": share(r"[^\p{Lu}]+"), "digits": share(r"[^\p{N}]+"),
        "sentence_marks": share(r"[^.,]+"), "symbols": share(r"[\p{L}\p{N}\s.,;:'\"()?-]+"),
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(count), "word_length": F.length(F.array_join(words, "")) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines), "log_words": F.log(count),
    }


def with_shape(docs: DataFrame, text_col: str, into: str) -> DataFrame:
    return docs.withColumn(into, F.struct(*(x.cast("double").alias(name) for name, x in shape(F.col(text_col)).items())))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        most_examples: int = 50_000) -> PipelineModel | None:
    """Learn quality (0 or 1) from at most ``most_examples`` labelled documents, chosen by a hash of the id.

    Null labels are left out. Unless both classes occur there is no classifier.
    """
    chosen = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_examples))
    rows = with_shape(docs.select(F.col(id_col).alias("id"), text_col).join(F.broadcast(chosen), "id"), text_col, "shape").select("label", "shape.*")
    if rows.select("label").distinct().count() < 2:
        return None
    names = [c for c in rows.columns if c != "label"]
    squares = [f"{c}_squared" for c in names]
    rows = rows.withColumns({s: F.col(c) * F.col(c) for s, c in zip(squares, names)})
    return Pipeline(stages=[VectorAssembler(inputCols=names + squares, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(maxIter=100, regParam=1e-4)]).fit(rows)


def classify(docs: DataFrame, classifier: PipelineModel | None, text_col: str = "text") -> DataFrame:
    """Replace the text by evidence: the classifier's probability of good quality (0.5 without one)."""
    docs = docs.drop("evidence")
    if classifier is None:
        return docs.drop(text_col).withColumn("evidence", F.lit(0.5))
    others, shaped = free_name(docs, "others"), free_name(docs, "shape")
    rows = with_shape(docs, text_col, shaped).select(F.struct(*(c for c in docs.columns if c != text_col)).alias(others), f"{shaped}.*")
    rows = rows.withColumns({f"{c}_squared": F.col(c) * F.col(c) for c in rows.columns if c != others})
    return classifier.transform(rows).select(f"{others}.*", vector_to_array("probability")[1].alias("evidence"))


def logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def with_sites(rows: DataFrame, levels: list[str]) -> DataFrame:
    """Add site_quality, the posterior of each row's site without the row itself, and quality.

    ``levels`` names columns from host to path; null is a site of its own. A site
    counts as so many documents beside the mean of the level above as the spread
    between sites suggests. Only sums for each site are grouped and joined, so a
    site may hold any share of the rows.
    """
    rows = reliable_checkpoint(rows.drop("site_quality", "quality"))  # classified once, read for every level
    total = rows.agg(F.avg("evidence").alias("mean")).first()["mean"]
    total = 0.5 if total is None else total
    above, out = F.lit(total), rows
    for depth in range(1, len(levels) + 1):
        names = [free_name(out, f"site_{k}") for k in range(depth)]
        sums = rows.groupBy(*(F.col(c).alias(n) for c, n in zip(levels, names))).agg(F.count("*").alias("n"), F.sum("evidence").alias("good"), F.var_pop("evidence").alias("within"))
        spread = sums.agg(F.sum("within") / F.count("*"), F.var_pop(F.col("good") / F.col("n"))).first()
        weight = min(1000.0, max(1.0, (spread[0] or 0) / max(spread[1] or 0, 1e-9)))
        n, good, mean = free_name(out, "n"), free_name(out, "good"), free_name(out, f"mean_{depth}")
        sums = sums.select(*names, F.col("n").alias(n), F.col("good").alias(good))
        same = [F.col(c).eqNullSafe(F.col(x)) for c, x in zip(levels, names)]
        condition = same[0]
        for more in same[1:]:
            condition = condition & more
        out = out.join(sums, condition).withColumn(mean, (F.col(good) - F.col("evidence") + weight * above) / (F.col(n) - 1 + weight)).drop(*names, n, good)
        above = F.col(mean)
    joined = logit(F.col("evidence")) - logit(F.lit(total)) + logit(above)
    return out.withColumn("site_quality", above).withColumn("quality", 1 / (1 + F.exp(-joined))).select(*rows.columns, "site_quality", "quality")
