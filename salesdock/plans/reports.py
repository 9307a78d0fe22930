"""Sales reports over the published star schema and operational tables.

Every report takes `w`, anything with ``table(name) -> DataFrame`` and
``rows(name) -> int`` (a `TableStore`), and returns a lazy DataFrame.

Plan shape: reports that need monthly totals only read those. Else the fact is first aggregated per surrogate key (a partial, map-side
aggregate, so a hot customer or product collapses inside each task), then joined
to the dimension, then re-aggregated by the dimension attribute. A dimension is
broadcast only when its published row count proves it fits; windows run over
already aggregated rows (one per period or category), never over fact rows.

Conventions: a "transaction" or "purchase" is an order line; products and
customers are grouped by name, so namesakes merge (except in
`top_customers_share`); the previous period is the previous one that has sales.
Money sums are decimal(28,2); averages and percentages are exact quotients
rounded half-up to 6 places.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import div_half_up, growth_percent, percent_half_up
from ..operators.joins import hot_keys, lookup_join, sized_broadcast
from .totals import TOTALS

SUM = "decimal(28,2)"
DIFF = "decimal(29,2)"
AVG = "decimal(22,6)"
PCT = "decimal(38,6)"

# The product followed by `product_demand_by_month` unless another is named.
DEFAULT_PRODUCT = "Braided USB-C Cable 2m"
TOP_N = 5


class Tables(Protocol):
    def table(self, name: str) -> DataFrame: ...

    def rows(self, name: str) -> int: ...


FACT = "DW_FactSales"

def _partials() -> dict[str, Column]:
    """Per-key partial measures of the fact, combined by `_final` after the dimension join."""
    return {
        "_lines": F.count(F.lit(1)),
        "_units": F.sum("Quantity"),
        "_amount": F.sum("SalesAmount"),
        "_price": F.sum("UnitPrice"),
    }


def _final(name: str) -> Column:
    total = F.sum(name)
    return total.cast("bigint") if name in ("_lines", "_units") else total.cast(SUM)


def _dim(w: Tables, name: str, key: str, *cols: str) -> DataFrame:
    return sized_broadcast(w.table(name).select(key, *cols), w.rows(name))


def measures_by(
    w: Tables,
    keys: list[tuple[str, str]],
    group_by: list[str],
    fact: DataFrame | None = None,
) -> DataFrame:
    """Lines, units, sales and unit-price sums per `group_by` over the fact joined to dimensions.

    `keys` lists (fact key column, dimension table); `group_by` names dimension
    attributes. The fact is pre-aggregated per key before any dimension join.
    """
    fact = w.table(FACT) if fact is None else fact
    key_cols = [k for k, _ in keys]
    partial = fact.groupBy(*key_cols).agg(*[e.alias(n) for n, e in _partials().items()])
    joined = partial
    for key, dim in keys:
        attrs = [c for c in group_by if c in w.table(dim).columns and c not in key_cols]
        joined = joined.join(_dim(w, dim, key, *attrs), key)
    return joined.groupBy(*group_by).agg(*[_final(n).alias(n) for n in _partials()])


DATE = ("DateKey", "DW_DimDate")
PRODUCT = ("ProductKey", "DW_DimProduct")
CUSTOMER = ("CustomerKey", "DW_DimCustomer")
LOCATION = ("LocationKey", "DW_DimLocation")


# Some reports need no more than the stored monthly totals, which are far smaller than the fact.
def _total_sums() -> list[Column]:
    return [
        F.sum("Lines").cast("bigint").alias("_lines"),
        F.sum("Units").cast("bigint").alias("_units"),
        F.sum("Revenue").cast(SUM).alias("_amount"),
    ]


def _totals(w: Tables, grain: str) -> DataFrame:
    return w.table(TOTALS).where(F.col("Grain") == grain)


def totals_by(w: Tables, grain: str, key: tuple[str, str], group_by: list[str]) -> DataFrame:
    """Lines, units and sales per `group_by`, attributes of the dimension of `grain`, from the stored totals."""
    column, dim = key
    per_key = _totals(w, grain).groupBy(F.col("MemberKey").alias(column)).agg(
        F.sum("Lines").alias("Lines"), F.sum("Units").alias("Units"), F.sum("Revenue").alias("Revenue")
    )
    return per_key.join(_dim(w, dim, column, *group_by), column).groupBy(*group_by).agg(*_total_sums())


# ------------------------------------------------------------ operational queries


def sales_detail(w: Tables) -> DataFrame:
    """Every order line with its order, customer and product; negative lines included."""
    details = w.table("OrderDetails")
    lines = details.select("OrderDetailID", "OrderID", "ProductID", "Quantity", "TotalPrice")
    orders = w.table("Orders").select("OrderID", "CustomerID", "OrderDate", "Status")
    customers = w.table("Customers").select("CustomerID", "FirstName", "LastName")
    products = w.table("Products").select("ProductID", "ProductName")
    # Customers are attached to the orders and products to the narrow lines, so that names travel once.
    named = lookup_join(
        orders,
        customers,
        "CustomerID",
        small_rows=w.rows("Customers"),
        hot=hot_keys(orders, "CustomerID", w.rows("Orders")),
        spread_by=["OrderID"],
    )
    lines = lookup_join(
        lines,
        products,
        "ProductID",
        small_rows=w.rows("Products"),
        hot=hot_keys(details, "ProductID", w.rows("OrderDetails")),
        spread_by=["OrderDetailID"],
    )
    joined = lines.join(named, "OrderID")
    return joined.select(
        "OrderID", "FirstName", "LastName", "ProductName", "Quantity", "TotalPrice", "OrderDate", "Status"
    )


def invoice_listing(w: Tables) -> DataFrame:
    """All invoices that have their order."""
    invoices = w.table("Invoices").select("InvoiceID", "OrderID", "InvoiceDate", "TotalAmount")
    return invoices.join(w.table("Orders").select("OrderID"), "OrderID").select(
        "InvoiceID", "OrderID", "InvoiceDate", "TotalAmount"
    ).orderBy("InvoiceID")


# ------------------------------------------------------------------- overall


def total_sales(w: Tables) -> DataFrame:
    """Sum of SalesAmount over the whole fact; NULL when it is empty."""
    return _totals(w, "day").agg(F.sum("Revenue").cast(SUM).alias("TotalVentasGlobal"))


def avg_sale_per_line(w: Tables) -> DataFrame:
    """Mean SalesAmount per fact line; NULL when the fact is empty."""
    agg = w.table(FACT).agg(F.sum("SalesAmount").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(div_half_up(F.col("s"), F.col("n")).cast(AVG).alias("PromedioVentaPorTransaccion"))


def total_invoiced(w: Tables) -> DataFrame:
    """Sum of all invoice totals, negative lines included; NULL when there are none."""
    return w.table("Invoices").agg(F.sum("TotalAmount").cast(SUM).alias("TotalVentasFacturadas"))


# -------------------------------------------------------------------- periods


def sales_by_day(w: Tables) -> DataFrame:
    """Lines and sales per calendar day that has sales."""
    m = measures_by(w, [DATE], ["FullDate"])
    return m.select("FullDate", F.col("_lines").alias("TotalTransacciones"), F.col("_amount").alias("TotalVentas")).orderBy(
        "FullDate"
    )


def sales_by_month(w: Tables) -> DataFrame:
    """Lines and sales per (Year, Month) that has sales."""
    year = F.floor(F.col("Period") / 100).cast("int").alias("Year")
    m = _totals(w, "day").groupBy(year, (F.col("Period") % 100).alias("Month")).agg(*_total_sums())
    return m.select(
        "Year", "Month", F.col("_lines").alias("TotalTransacciones"), F.col("_amount").alias("TotalVentas")
    ).orderBy("Year", "Month")


def sales_by_year(w: Tables) -> DataFrame:
    """Lines and sales per year that has sales; a mistyped far-future year is a row like any other."""
    m = measures_by(w, [DATE], ["Year"])
    return m.select("Year", F.col("_lines").alias("TotalTransacciones"), F.col("_amount").alias("TotalVentas")).orderBy(
        "Year"
    )


def monthly_trend(w: Tables) -> DataFrame:
    """Revenue per month with its quarter; no subtotals."""
    m = measures_by(w, [DATE], ["Year", "Quarter", "Month"])
    return m.select("Year", "Quarter", "Month", F.col("_amount").alias("VentasMes")).orderBy("Year", "Quarter", "Month")


def peak_months(w: Tables, n: int = TOP_N) -> DataFrame:
    """The `n` months with the highest revenue; ties by Year, then Month."""
    m = measures_by(w, [DATE], ["Year", "Month"])
    return (
        m.select("Year", "Month", F.col("_amount").alias("VentasMes"))
        .orderBy(F.desc("VentasMes"), F.asc("Year"), F.asc("Month"))
        .limit(n)
    )


def year_to_date_revenue(w: Tables) -> DataFrame:
    """Monthly revenue and its running total within each year."""
    m = measures_by(w, [DATE], ["Year", "Month"]).select("Year", "Month", F.col("_amount").alias("IngresoMes"))
    ytd = Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("IngresoAcumuladoAnual", F.sum("IngresoMes").over(ytd).cast(SUM)).orderBy("Year", "Month")


def _growth(periods: DataFrame, order: list[str], value: str, previous: str, growth: str) -> DataFrame:
    """Each period's value, the previous period's (the previous row that has sales) and growth.

    The window runs over one row per period, not over fact rows.
    """
    prior = Window.orderBy(*order)
    with_prev = periods.withColumn(previous, F.lag(value).over(prior))
    pct = F.when(F.col(previous) != 0, growth_percent(F.col(value), F.col(previous))).cast(PCT)
    return with_prev.withColumn(growth, pct).orderBy(*order)


def year_over_year(w: Tables) -> DataFrame:
    """Yearly revenue, the previous year with sales, and growth in percent."""
    years = measures_by(w, [DATE], ["Year"]).select("Year", F.col("_amount").alias("TotalVentas"))
    return _growth(years, ["Year"], "TotalVentas", "VentasAnioAnterior", "CrecimientoPorcentual")


def month_over_month(w: Tables) -> DataFrame:
    """Monthly revenue, the previous month with sales (across years), and growth in percent."""
    months = measures_by(w, [DATE], ["Year", "Month"]).select("Year", "Month", F.col("_amount").alias("TotalVentasMes"))
    return _growth(months, ["Year", "Month"], "TotalVentasMes", "VentasMesAnterior", "CrecimientoPctMensual")


def quarter_over_quarter(w: Tables) -> DataFrame:
    """Quarterly revenue, the previous quarter with sales, and growth in percent."""
    quarters = measures_by(w, [DATE], ["Year", "Quarter"]).select(
        "Year", "Quarter", F.col("_amount").alias("TotalVentasTrimestre")
    )
    return _growth(
        quarters, ["Year", "Quarter"], "TotalVentasTrimestre", "VentasTrimestreAnterior", "CrecimientoPctTrimestral"
    )


# ------------------------------------------------------------------- location


def sales_by_location(w: Tables) -> DataFrame:
    """Units and revenue per (Country, Region, City); missing parts labelled after grouping."""
    m = totals_by(w, "location", LOCATION, ["Country", "Region", "City"])
    out = m.select(
        F.coalesce("Country", F.lit("SinPais")).alias("Country"),
        F.coalesce("Region", F.lit("SinRegion")).alias("Region"),
        F.coalesce("City", F.lit("SinCiudad")).alias("City"),
        F.col("_units").alias("VolumenUnidades"),
        F.col("_amount").alias("IngresoTotal"),
    )
    return out.orderBy(F.desc("IngresoTotal"), "Country", "Region", "City")


def region_performance(w: Tables) -> DataFrame:
    """Revenue and units per analytic region (Region, else Country, taken before grouping) and city."""
    fact = w.table(FACT)
    partial = fact.groupBy("LocationKey").agg(F.sum("SalesAmount").alias("_amount"), F.sum("Quantity").alias("_units"))
    places = _dim(w, "DW_DimLocation", "LocationKey", "City", "Region", "Country").select(
        "LocationKey", F.coalesce("Region", "Country").alias("RegionAnalitica"), "City"
    )
    out = (
        partial.join(places, "LocationKey")
        .groupBy("RegionAnalitica", "City")
        .agg(F.sum("_amount").cast(SUM).alias("IngresoTotal"), F.sum("_units").cast("bigint").alias("UnidadesVendidas"))
    )
    return out.orderBy(F.desc("IngresoTotal"), "RegionAnalitica", "City")


# -------------------------------------------------------------------- products


def revenue_by_product(w: Tables) -> DataFrame:
    """Revenue per product name, highest first."""
    m = totals_by(w, "product", PRODUCT, ["ProductName"])
    return m.select("ProductName", F.col("_amount").alias("IngresoTotal")).orderBy(F.desc("IngresoTotal"), "ProductName")


def slow_moving_products(w: Tables) -> DataFrame:
    """Every sold product name, fewest units first, then lowest revenue."""
    m = measures_by(w, [PRODUCT], ["ProductName"])
    return m.select(
        "ProductName", F.col("_units").alias("UnidadesVendidas"), F.col("_amount").alias("IngresoTotal")
    ).orderBy("UnidadesVendidas", "IngresoTotal", "ProductName")


def top_products(w: Tables, n: int = TOP_N) -> DataFrame:
    """The `n` product names with the most units over all years."""
    m = measures_by(w, [PRODUCT], ["ProductName"])
    return (
        m.select("ProductName", F.col("_units").alias("UnidadesVendidas"))
        .orderBy(F.desc("UnidadesVendidas"), "ProductName")
        .limit(n)
    )


def top_products_latest_year(w: Tables, n: int = TOP_N) -> DataFrame:
    """The `n` product names with the most units in the latest year of the date dimension.

    That year counts order dates without sales, so the report is empty when the
    latest ordered year has no sales. The fact is read for that year only.
    """
    latest = w.table("DW_DimDate").agg(F.max("Year").alias("y")).first()["y"]
    fact = w.table(FACT)
    if latest is None:
        return measures_by(w, [PRODUCT], ["ProductName"], fact=fact.limit(0)).select(
            "ProductName", F.col("_units").alias("UnidadesVendidas"), F.col("_amount").alias("IngresoTotal")
        )
    if "DateYear" in fact.columns:
        fact = fact.where(F.col("DateYear") == F.lit(int(latest)))
    year_dates = w.table("DW_DimDate").where(F.col("Year") == F.lit(int(latest))).select("DateKey")
    fact = fact.join(sized_broadcast(year_dates, w.rows("DW_DimDate")), "DateKey")
    m = measures_by(w, [PRODUCT], ["ProductName"], fact=fact)
    return (
        m.select("ProductName", F.col("_units").alias("UnidadesVendidas"), F.col("_amount").alias("IngresoTotal"))
        .orderBy(F.desc("UnidadesVendidas"), "ProductName")
        .limit(n)
    )


def product_demand_by_month(w: Tables, name: str = DEFAULT_PRODUCT) -> DataFrame:
    """Monthly units and revenue of every product called exactly `name`."""
    keys = w.table("DW_DimProduct").where(F.col("ProductName") == F.lit(name)).select("ProductKey")
    fact = w.table(FACT).join(sized_broadcast(keys, w.rows("DW_DimProduct")), "ProductKey")
    m = measures_by(w, [DATE], ["Year", "Month"], fact=fact)
    return m.select(
        "Year", "Month", F.col("_units").alias("UnidadesVendidas"), F.col("_amount").alias("IngresoMensual")
    ).orderBy("Year", "Month")


def avg_unit_price_by_product(w: Tables) -> DataFrame:
    """Unweighted mean of the already rounded UnitPrice per product name."""
    m = measures_by(w, [PRODUCT], ["ProductName"])
    avg = div_half_up(F.col("_price"), F.col("_lines")).cast(AVG)
    return m.select("ProductName", avg.alias("PrecioPromedioVenta")).orderBy(F.desc("PrecioPromedioVenta"), "ProductName")


def product_seasonality(w: Tables) -> DataFrame:
    """Units per product name and calendar month, all years pooled."""
    dates = _dim(w, "DW_DimDate", "DateKey", "Month")
    fact = w.table(FACT).select("DateKey", "ProductKey", "Quantity").join(dates, "DateKey")
    partial = fact.groupBy("ProductKey", "Month").agg(F.sum("Quantity").alias("_units"))
    names = _dim(w, "DW_DimProduct", "ProductKey", "ProductName")
    out = partial.join(names, "ProductKey").groupBy("ProductName", "Month").agg(
        F.sum("_units").cast("bigint").alias("UnidadesVendidas")
    )
    return out.orderBy("ProductName", "Month")


def category_gap(w: Tables) -> DataFrame:
    """Revenue per category (NULL its own group) and its gap to the next higher category."""
    m = measures_by(w, [PRODUCT], ["Category"]).select("Category", F.col("_amount").alias("VentasCategoria"))
    rank = [F.desc("VentasCategoria"), F.asc_nulls_first("Category")]
    gap = (F.col("VentasCategoria") - F.lag("VentasCategoria").over(Window.orderBy(*rank))).cast(DIFF)
    return m.withColumn("DiferenciaVsCategoriaAnterior", gap).orderBy(*rank)


def category_share(w: Tables) -> DataFrame:
    """Revenue per category and its percentage of all revenue."""
    m = measures_by(w, [PRODUCT], ["Category"]).select("Category", F.col("_amount").alias("TotalCategoria"))
    total = F.sum("TotalCategoria").over(Window.partitionBy())
    share = F.when(total != 0, percent_half_up(F.col("TotalCategoria"), total)).cast(PCT)
    return m.withColumn("PorcentajeDelTotal", share).orderBy(F.desc("TotalCategoria"), F.asc_nulls_first("Category"))


# ------------------------------------------------------------------- customers


def top_customers_by_purchases(w: Tables, n: int = TOP_N) -> DataFrame:
    """The `n` customer names with the most purchase lines."""
    m = measures_by(w, [CUSTOMER], ["FullName"])
    return m.select("FullName", F.col("_lines").alias("NumeroCompras")).orderBy(F.desc("NumeroCompras"), "FullName").limit(n)


def revenue_by_customer(w: Tables) -> DataFrame:
    """Units and revenue per customer name, highest revenue first."""
    m = measures_by(w, [CUSTOMER], ["FullName"])
    return m.select(
        "FullName", F.col("_units").alias("VolumenComprado"), F.col("_amount").alias("IngresoGenerado")
    ).orderBy(F.desc("IngresoGenerado"), "FullName")


def avg_units_by_customer(w: Tables) -> DataFrame:
    """Mean units per purchase line per customer name (a decimal, not an integer mean)."""
    m = measures_by(w, [CUSTOMER], ["FullName"])
    avg = div_half_up(F.col("_units"), F.col("_lines")).cast(AVG)
    return m.select("FullName", avg.alias("PromedioProductosPorTransaccion")).orderBy(
        F.desc("PromedioProductosPorTransaccion"), "FullName"
    )


def avg_sale_by_customer(w: Tables) -> DataFrame:
    """Mean sales amount per purchase line per customer name."""
    m = measures_by(w, [CUSTOMER], ["FullName"])
    avg = div_half_up(F.col("_amount"), F.col("_lines")).cast(AVG)
    return m.select("FullName", avg.alias("PromedioVentaPorCliente")).orderBy(F.desc("PromedioVentaPorCliente"), "FullName")


def top_customers_share(w: Tables, n: int = TOP_N) -> DataFrame:
    """Share of all revenue earned from the `n` highest-revenue customers (by key, not name).

    Exactly one row; NULL when total revenue is 0 or the fact is empty.
    """
    fact = w.table(FACT)
    per_customer = measures_by(w, [CUSTOMER], ["CustomerKey", "FullName"], fact=fact).select(
        "CustomerKey", F.col("_amount").alias("rev")
    )
    top = per_customer.orderBy(F.desc("rev"), "CustomerKey").limit(n)
    parts = top.agg(F.sum("rev").alias("top"), F.lit(None).cast(SUM).alias("total")).unionByName(
        fact.agg(F.lit(None).cast(SUM).alias("top"), F.sum("SalesAmount").cast(SUM).alias("total"))
    )
    both = parts.agg(F.max("top").alias("top"), F.max("total").alias("total"))
    share = F.when(F.col("total") != 0, percent_half_up(F.coalesce("top", F.lit(0)), F.col("total"))).cast(PCT)
    return both.select(share.alias("PorcentajeTop5Clientes"))


def sales_by_segment(w: Tables) -> DataFrame:
    """Lines, units and revenue per customer country and type; missing values labelled after grouping."""
    m = measures_by(w, [CUSTOMER], ["Country", "CustomerType"])
    out = m.select(
        F.coalesce("Country", F.lit("SinPais")).alias("Pais"),
        F.coalesce("CustomerType", F.lit("SinTipo")).alias("TipoCliente"),
        F.col("_lines").alias("Transacciones"),
        F.col("_units").alias("Unidades"),
        F.col("_amount").alias("IngresoTotal"),
    )
    return out.orderBy(F.desc("IngresoTotal"), "Pais", "TipoCliente")


def sales_by_product_customer_month(w: Tables) -> DataFrame:
    """Revenue per product name, customer name and month."""
    dates = _dim(w, "DW_DimDate", "DateKey", "Year", "Month")
    fact = w.table(FACT).select("DateKey", "ProductKey", "CustomerKey", "SalesAmount").join(dates, "DateKey")
    partial = fact.groupBy("ProductKey", "CustomerKey", "Year", "Month").agg(F.sum("SalesAmount").alias("_amount"))
    # A busy customer or product keeps many rows after this aggregate (one per
    # partner and month), so unless the dimension is broadcast its hot keys are
    # salted; they are found from a single fact column.
    fact_rows = w.rows(FACT)
    spread = [F.col("ProductKey"), F.col("CustomerKey"), F.col("Year"), F.col("Month")]
    named = lookup_join(
        partial,
        w.table("DW_DimProduct").select("ProductKey", "ProductName"),
        "ProductKey",
        small_rows=w.rows("DW_DimProduct"),
        hot=hot_keys(w.table(FACT).select("ProductKey"), "ProductKey", fact_rows),
        spread_by=spread,
    )
    named = lookup_join(
        named,
        w.table("DW_DimCustomer").select("CustomerKey", "FullName"),
        "CustomerKey",
        small_rows=w.rows("DW_DimCustomer"),
        hot=hot_keys(w.table(FACT).select("CustomerKey"), "CustomerKey", fact_rows),
        spread_by=spread,
    )
    out = named.groupBy("ProductName", "FullName", "Year", "Month").agg(F.sum("_amount").cast(SUM).alias("TotalVentas"))
    return out.orderBy("Year", "Month", F.desc("TotalVentas"), "ProductName", "FullName")


def sales_by_weekday(w: Tables) -> DataFrame:
    """Lines, units and revenue per ISO weekday (1 = Monday), to plan the desk by day."""
    dates = w.table("DW_DimDate").select(
        "DateKey",
        ((F.dayofweek("FullDate") + 5) % 7 + 1).alias("Weekday"),
        F.date_format("FullDate", "EEEE").alias("WeekdayName"),
    )
    partial = w.table(FACT).groupBy("DateKey").agg(*[e.alias(n) for n, e in _partials().items()])
    joined = partial.join(sized_broadcast(dates, w.rows("DW_DimDate")), "DateKey")
    out = joined.groupBy("Weekday", "WeekdayName").agg(
        _final("_lines").alias("Transacciones"), _final("_units").alias("Unidades"), _final("_amount").alias("IngresoTotal")
    )
    return out.select(F.col("Weekday").cast("int"), "WeekdayName", "Transacciones", "Unidades", "IngresoTotal").orderBy("Weekday")


def category_monthly_revenue(w: Tables) -> DataFrame:
    """Revenue per product category and month, with the category's share of that month."""
    dates = _dim(w, "DW_DimDate", "DateKey", "Year", "Month")
    fact = w.table(FACT).select("DateKey", "ProductKey", "SalesAmount").join(dates, "DateKey")
    partial = fact.groupBy("ProductKey", "Year", "Month").agg(F.sum("SalesAmount").alias("_amount"))
    named = partial.join(_dim(w, "DW_DimProduct", "ProductKey", "Category"), "ProductKey")
    per = named.groupBy("Category", "Year", "Month").agg(F.sum("_amount").cast(SUM).alias("Ventas"))
    month_total = F.sum("Ventas").over(Window.partitionBy("Year", "Month"))
    share = F.when(month_total != 0, percent_half_up(F.col("Ventas"), month_total)).cast(PCT)
    return per.withColumn("PorcentajeDelMes", share).orderBy("Year", "Month", F.desc("Ventas"), F.asc_nulls_first("Category"))
