"""Which sales are of the same home, however its address was typed.

Addresses are compared by words, so case, spaces and full stops don't matter.
Sales of one home agree in district and in every number of house and flat.
Beyond that one spelling slip is allowed in street, postcode or house name:
two texts that differ by one letter lost, doubled, changed or swapped become
equal once a letter is taken out of each. Every address is therefore filed
under its texts with each letter left out, and addresses that meet there are of
one home. No two addresses are ever compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.groups import materialize

#: Short forms of the last word of a street's name.
STREET_KINDS = {
    "AV": "AVENUE", "AVE": "AVENUE", "CL": "CLOSE", "CRES": "CRESCENT", "CT": "COURT", "DR": "DRIVE", "GDNS": "GARDENS", "GR": "GROVE",
    "GRN": "GREEN", "LN": "LANE", "PL": "PLACE", "RD": "ROAD", "SQ": "SQUARE", "ST": "STREET", "TER": "TERRACE", "TERR": "TERRACE",
}
#: Words that say what a numbered part of a house is called.
UNITS = ("FLAT", "APARTMENT", "APT", "UNIT")


def words(text: str) -> Column:
    """The runs of letters and digits of a column, in capitals; none for null."""
    return F.coalesce(F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.array().cast("array<string>"))


def slips(text: Column) -> Column:
    """``text`` and every text that one letter less leaves of it."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                          lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), without))


def addresses(sales: DataFrame) -> DataFrame:
    """``sales`` with the parts of their address that are compared, and ``address``, a key of all of them.

    A sale without any number or name of a house has an address of its own.
    """
    kinds = F.create_map(*[F.lit(x) for pair in STREET_KINDS.items() for x in pair])
    street = words("street")
    last = F.try_element_at(street, F.lit(-1))
    spelt = F.concat(F.slice(street, 1, F.greatest(F.size(street) - 1, F.lit(0))), F.array(F.coalesce(F.try_element_at(kinds, last), last)))
    house = F.concat(words("saon"), words("paon"))
    number = lambda w: w.rlike(r"\p{N}")
    parts = sales.withColumns({
        "_district": F.array_join(words("district"), " "),
        "_postcode": F.nullif(F.array_join(words("postcode"), ""), F.lit("")),
        "_street": F.when(F.size(street) > 0, F.array_join(spelt, "")),
        "_numbers": F.array_join(F.filter(house, number), " "),
        "_name": F.array_join(F.filter(house, lambda w: ~number(w) & ~w.isin(*UNITS)), "")})
    known = (F.col("_numbers") != "") | (F.col("_name") != "")
    place = [F.coalesce(c, F.lit("-")) for c in ("_district", "_postcode", "_street", "_numbers", "_name")]
    return parts.withColumn("address", F.md5(F.concat_ws("\n", *place, F.when(~known, F.col("transaction_id")))))


def _filled(forms: DataFrame, missing: str, other: str) -> DataFrame:
    """Give addresses without ``missing`` the one most sales have that agree in all else."""
    same = ["_district", "_numbers", "_name", other]
    usual = (forms.filter(F.col(missing).isNotNull() & F.col(other).isNotNull()).groupBy(*same, missing).agg(F.sum("n").alias("n"))
             .groupBy(*same).agg(F.max_by(missing, F.struct("n", missing)).alias("_usual")))
    gaps = forms.filter(F.col(missing).isNull()).join(usual, same, "left").withColumn(missing, F.col("_usual")).select(*forms.columns)
    return forms.filter(F.col(missing).isNotNull()).unionByName(gaps)


def homes_of(forms: DataFrame) -> DataFrame:
    """address and home_id, the smallest address that slips lead to, for distinct addresses with their number ``n`` of sales."""
    full = _filled(_filled(forms, "_street", "_postcode"), "_postcode", "_street")
    comparable = full.filter("_street is not null and _postcode is not null and (_numbers != '' or _name != '')")
    names = slips(F.col("_name"))
    key = lambda kind, slip, exact: F.flatten(F.transform(slip, lambda s: F.transform(names, lambda n: F.xxhash64(F.concat_ws(
        "\n", F.lit(kind), F.col("_district"), F.col("_numbers"), exact, s, n)))))
    filed = comparable.select("address", F.explode(F.array_distinct(F.concat(
        key("street", slips(F.col("_street")), F.col("_postcode")), key("postcode", slips(F.col("_postcode")), F.col("_street"))))).alias("key"))
    # Keys with one address link nothing.
    shared = filed.withColumn("_met", F.count("*").over(Window.partitionBy("key"))).filter("_met > 1").select("address", "key")
    linked = materialize(shared.withColumn("home_id", F.col("address")))
    while True:
        least = linked.withColumn("_least", F.min("home_id").over(Window.partitionBy("key")))
        now = materialize(least.select("address", "key", F.min("_least").over(Window.partitionBy("address")).alias("_home"), "home_id"))
        settled = now.filter("_home != home_id").isEmpty()
        linked = now.select("address", "key", F.col("_home").alias("home_id"))
        if settled:
            break
    found = linked.select("address", "home_id").distinct()
    return forms.select("address").join(found, "address", "left").select("address", F.coalesce("home_id", "address").alias("home_id"))


def property_histories(sales: DataFrame) -> DataFrame:
    """transaction_id, home_id, sale_number and previous_price for clean sales, one row each.

    A home's sales are numbered by date, missing dates last, then by transaction_id.
    """
    keyed = addresses(sales)
    forms = materialize(keyed.groupBy("address", "_district", "_postcode", "_street", "_numbers", "_name").agg(F.count("*").alias("n")))
    order = Window.partitionBy("home_id").orderBy(F.col("date_of_transfer").asc_nulls_last(), "transaction_id")
    return keyed.join(homes_of(forms), "address").select(
        "transaction_id", "home_id", F.row_number().over(order).alias("sale_number"), F.lag("price").over(order).alias("previous_price"))
