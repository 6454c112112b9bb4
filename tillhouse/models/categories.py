"""Product categories learned from descriptions and basket co-occurrence.

Each product embedding is initialized as a random projection of the words in its descriptions.
Two rounds of averaging over co-purchased products then move products with similar purchase
patterns closer together (as in FastRP; Chen et al., CIKM 2019). Aggregating per basket avoids
generating product pairs and keeps the cost linear in the number of invoice lines. Finally,
k-means clusters the embeddings into categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import basket_items
from tillhouse.functions.lines import product_name
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.models.basket_means import Baskets
from tillhouse.models.kmeans import fit_centres, nearest_centre
from tillhouse.operators.cleaning import filter_not_null
from tillhouse.operators.joins import attach_scalars, skew_safe_join
from tillhouse.operators.ordering import add_running_totals, top_n_per_group
from tillhouse.storage.workspace import materialize

DIMENSIONS = 32
SMOOTHING_STEPS = 2
WORDS_IN_NAME = 3
UNNAMED = "UNNAMED"
_WORD = r"\p{L}{2,}"


def product_categories(purchases: DataFrame, count: int = 12) -> DataFrame:
    """Return each stock code's most frequent ``description`` and zero-based ``category``.

    ``category_name`` lists the category's most representative words.
    """
    description = F.col("description")
    name = product_name(description).alias("description")
    names = materialize(
        filter_not_null(purchases, "stockcode").groupBy("stockcode", name).count()
    )
    word = F.explode(F.regexp_extract_all(F.upper(description), F.lit(_WORD), 0)).alias(
        "word"
    )
    words = materialize(names.select("stockcode", word).distinct())
    products = names.groupBy("stockcode").agg(
        F.expr(
            "min_by(description, (description IS NULL, -count, description)) AS description"
        )
    )

    vectors = materialize(_build_word_vectors(_index_products(products), words))
    baskets = Baskets(
        basket_items(purchases), vectors.select("stockcode", "number"), DIMENSIONS
    )
    for _ in range(SMOOTHING_STEPS):
        vectors = materialize(_build_cooccurrence_vectors(vectors, baskets))
    baskets.close()
    embeddings = materialize(_smooth_by_shared_words(products, vectors, words))

    features = F.col("vector")
    category = nearest_centre(features, fit_centres(embeddings, features, count)).alias(
        "category"
    )
    assignments = materialize(embeddings.select("stockcode", category))
    return (
        products.join(assignments, "stockcode")
        .join(_derive_category_names(assignments, words), "category", "left")
        .select("stockcode", "description", "category", "category_name")
        .fillna({"category_name": UNNAMED})
    )


def sales_by_category(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate products, lines, units and revenue by category (null for unmatched stock codes)."""
    product_totals = sales.groupBy("stockcode").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        sum_cents().alias("cents"),
    )
    return (
        product_totals.join(categories, "stockcode", "left")
        .groupBy("category", "category_name")
        .agg(
            F.count("stockcode").alias("products"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )


def _index_products(products: DataFrame) -> DataFrame:
    """Assign each ``stockcode`` a contiguous, zero-based index in ``number``."""
    indexed = add_running_totals(
        products.selectExpr("stockcode", "1 AS one"), ["stockcode"], "one"
    )
    return indexed.selectExpr("stockcode", "int(position - 1) AS number")


def _build_word_vectors(products: DataFrame, words: DataFrame) -> DataFrame:
    """Build random projections, mapping each bit of a word's hash to +1 or -1 in one dimension.

    Products with no words fall back to the hash of their stock code.
    """
    hashed = products.join(words, "stockcode", "left").selectExpr(
        "stockcode", "number", "xxhash64(nvl(word, stockcode)) AS bits"
    )
    by_product = hashed.groupBy("stockcode", "number")
    return _normalize_vectors(by_product.agg(_vector_sum("getbit(bits, {i}) * 2D - 1")))


def _build_cooccurrence_vectors(vectors: DataFrame, baskets: Baskets) -> DataFrame:
    """Average the vectors of co-purchased products, subtract the global mean and normalize.

    Products with no co-purchases are dropped.
    """
    basket_sums = baskets.summed_means(vectors).join(baskets.weights, "number")
    exclude_self = (
        "zip_with(vector, own, (total, x) -> total - own_weight * x) AS vector"
    )
    joined = basket_sums.join(vectors.withColumnRenamed("vector", "own"), "number")
    neighbours = materialize(
        joined.selectExpr("stockcode", "number", "weight", exclude_self)
    )

    totals = neighbours.agg(_vector_sum("vector[{i}]"), F.sum("weight")).toDF(
        "every", "all_weight"
    )
    centred = "zip_with(vector, every, (x, total) -> x / weight - total / all_weight) AS vector"
    with_totals = attach_scalars(neighbours.filter("weight > 0"), totals)
    return _normalize_vectors(with_totals.selectExpr("stockcode", "number", centred))


def _smooth_by_shared_words(
    products: DataFrame, vectors: DataFrame, words: DataFrame
) -> DataFrame:
    """Blend in vectors of products with shared words, so rarely sold products can be clustered."""
    # A pseudocount of 2 shrinks rare words' vectors towards zero so they cannot dominate.
    word_vectors = (
        words.join(vectors, "stockcode")
        .groupBy("word")
        .agg(_vector_sum("vector[{i}]"), (F.count("*") + 2).alias("uses"))
    )
    by_product = skew_safe_join(words, word_vectors, "word").groupBy("stockcode")
    text_vectors = _normalize_vectors(by_product.agg(_vector_sum("vector[{i}] / uses")))
    zeros = f"array_repeat(0D, {DIMENSIONS})"
    blend = f"zip_with(nvl(vector, {zeros}), nvl(by_name, {zeros}), (x, y) -> x + y) AS vector"
    return _normalize_vectors(
        products.join(vectors, "stockcode", "left")
        .join(text_vectors.withColumnRenamed("vector", "by_name"), "stockcode", "left")
        .selectExpr("stockcode", blend)
    )


def _derive_category_names(assignments: DataFrame, words: DataFrame) -> DataFrame:
    """Name each category after the words that are frequent within it and rare elsewhere."""
    counts = words.join(assignments, "stockcode").groupBy("category", "word").count()
    totals = words.groupBy("word").agg(F.count("*").alias("uses"))
    order = [F.expr("count * count / uses").desc(), "word"]
    top_words = top_n_per_group(
        counts.join(totals, "word"), ["category"], order, WORDS_IN_NAME
    )
    ordered = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return top_words.groupBy("category").agg(
        F.array_join(ordered, " / ").alias("category_name")
    )


def _vector_sum(element_sql: str) -> Column:
    """Build a ``vector`` aggregate that sums ``element_sql`` for each dimension ``{i}``."""
    sums = ", ".join(f"sum({element_sql.format(i=dim)})" for dim in range(DIMENSIONS))
    return F.expr(f"array({sums}) AS vector")


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    def divide_by_norm(squared_norm: Column) -> Column:
        return F.transform(
            "vector", lambda x: x / F.greatest(F.sqrt(squared_norm), F.lit(1e-9))
        )

    unit_vector = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm
    )
    return vectors.withColumn("vector", unit_vector)
