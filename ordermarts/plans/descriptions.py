"""Written descriptions of the columns that analysts find in the published tables.

A column means the same in every table unless ``_IN_TABLE`` says otherwise.
"""

from __future__ import annotations

_CALENDAR = {
    "date_key": "Calendar day of {}, to join the calendar dimension; NULL outside the calendar",
    "year": "Calendar year of {}",
    "quarter": "Quarter of {}, 1 to 4",
    "month": "Month number of {}, 1 to 12",
    "month_name": "English name of the month of {}",
    "quarter_name": "Quarter of {} as text, Q1 to Q4",
    "day_type": "Weekend (Saturday, Sunday) or Weekday, for {}",
    "season": "Winter (December to February), Spring, Summer or Fall, for {}",
}
_ROLES = {
    "order": "the day the order was placed",
    "ship": "the day the line was shipped",
    "commit": "the day by which delivery was promised",
    "receipt": "the day the customer received the line",
}

_COLUMNS = {
    # Keys
    "customer_key": "Identifies the customer who placed the order or whom the row describes",
    "order_key": "Identifies the order; joins order headers to their lines",
    "part_key": "Identifies the part that is sold or offered",
    "supplier_key": "Identifies the supplier that offers or delivers the part",
    "line_number": "Position of the line within its order, from 1",
    "nation_key": "Identifies the nation of the customer or supplier whom the row describes",
    "region_key": "Identifies the world region that the nation belongs to",
    "customer_nation_key": "Identifies the nation where the customer lives",
    "supplier_nation_key": "Identifies the nation where the supplier is based",
    "order_fact_key": "Running number of the sales fact's rows, from 1 without gaps",
    "pricing_fact_key": "Running number of the pricing fact's rows, from 1 without gaps",
    "shipping_fact_key": "Running number of the shipping fact's rows, from 1 without gaps",
    "customer_order_fact_key": "Running number of the customer order fact's rows, from 1 without gaps",
    "customer_summary_fact_key": "Running number of the customer summary's rows, from 1 without gaps",
    "supplier_performance_fact_key": "Running number of the supplier performance fact's rows, from 1 without gaps",
    "supplier_summary_fact_key": "Running number of the supplier summary's rows, from 1 without gaps",
    "order_fulfillment_fact_key": "Running number of the fulfilment fact's rows, from 1 without gaps",
    "order_summary_fact_key": "Running number of the order summary's rows, from 1 without gaps",
    # People, places and parts
    "customer_name": "Name under which the customer is registered",
    "customer_address": "Street address of the customer",
    "customer_phone": "Telephone number of the customer, with country code",
    "account_balance": "Money on the customer's account; negative if the customer owes",
    "market_segment": "Industry that the customer buys for, such as BUILDING",
    "segment_code": "Industry that the customer buys for, in lower case",
    "customer_segment": "Industry that the customer buys for, in lower case",
    "customer_comment": "Free text noted about the customer",
    "supplier_name": "Name under which the supplier is registered",
    "supplier_address": "Street address of the supplier",
    "supplier_phone": "Telephone number of the supplier, with country code",
    "supplier_acctbal": "Money on the supplier's account; negative if the supplier owes",
    "supplier_account_balance": "Money on the supplier's account; negative if the supplier owes",
    "supplier_comment": "Free text noted about the supplier",
    "nation_name": "Name of the nation, in capitals",
    "nation_comment": "Free text noted about the nation",
    "region_name": "Name of the world region, in capitals",
    "region_comment": "Free text noted about the region",
    "customer_nation": "Name of the nation where the customer lives",
    "customer_region": "World region where the customer lives",
    "customer_nation_name": "Name of the nation where the customer lives",
    "customer_region_name": "World region where the customer lives",
    "supplier_nation": "Name of the nation where the supplier is based",
    "supplier_region": "World region where the supplier is based",
    "supplier_nation_name": "Name of the nation where the supplier is based",
    "supplier_region_name": "World region where the supplier is based",
    "part_name": "Words that describe the part to buyers",
    "manufacturer": "Company that makes the part",
    "brand": "Brand under which the manufacturer sells the part",
    "part_type": "Finish, treatment and material of the part",
    "part_size": "Size number of the part",
    "container": "Packaging in which the part is sold",
    "retail_price": "Recommended price of one unit",
    "list_price": "Recommended price of one unit, from the product dimension",
    "part_comment": "Free text noted about the part",
    "partsupp_comment": "Free text noted about the supply offer",
    "available_quantity": "Units that the supplier has in stock",
    "supply_cost": "What the supplier charges for one unit",
    # Orders and lines as recorded
    "order_date": "Day on which the order was placed",
    "order_status": "F if all lines are filled, O if all are open, P if some are",
    "order_priority": "Urgency given to the order, from 1-URGENT to 5-LOW",
    "total_price": "Value of the order as recorded in its header",
    "clerk": "Employee who took the order",
    "ship_priority": "Shipping urgency recorded in the order header",
    "order_comment": "Free text noted about the order",
    "quantity": "Units of the part on the line",
    "extended_price": "Price of all units on the line, before discount and tax",
    "discount": "Share taken off the line's price, such as 0.05",
    "tax": "Tax rate on the discounted price, such as 0.08",
    "return_flag": "R if the line was returned, A if accepted, N if not yet known",
    "line_status": "F if the line is filled, O if it is open",
    "ship_date": "Day on which the line was shipped",
    "commit_date": "Day by which delivery was promised",
    "receipt_date": "Day on which the customer received the line",
    "ship_instruct": "Delivery instruction, such as DELIVER IN PERSON",
    "ship_mode": "Means of transport, such as AIR or TRUCK",
    "line_comment": "Free text noted about the line",
    # Calendar dimension
    "date_key": "The day itself, to which the facts' date keys refer",
    "full_date": "The day as a date, for display and date arithmetic",
    "year": "Calendar year of the day",
    "month": "Month number, 1 to 12",
    "day": "Day number within the month, 1 to 31",
    "day_of_week": "Day number within the week, from 1 for Sunday to 7 for Saturday",
    "day_of_year": "Day number within the year, 1 to 366",
    "week_of_year": "ISO week number; weeks start on Monday",
    "quarter": "Quarter number, 1 to 4",
    "day_type": "Weekend for Saturday and Sunday, else Weekday",
    "season": "Winter (December to February), Spring, Summer or Fall",
    "month_name": "English name of the month",
    "day_name": "English name of the weekday",
    "quarter_name": "Quarter as text, Q1 to Q4",
    "year_month": "Year and month as text, such as 1995-03",
    "year_quarter": "Year and quarter as text, such as 1995-Q1",
    "is_new_year": "True on 1 January",
    "is_year_end": "True on 31 December",
    "is_month_start": "True on the first day of a month",
    "is_month_end": "True on the last day of a month",
    # Money of a line
    "gross_revenue": "Line price before discount and tax",
    "discount_amount": "Money taken off: gross revenue times discount rate",
    "net_revenue": "Gross revenue less discount, before tax",
    "tax_amount": "Tax on net revenue",
    "gross_revenue_with_tax": "Gross revenue plus tax",
    "net_revenue_with_tax": "What the customer pays: net revenue plus tax",
    "supplier_cost": "Supply cost of all units on the line",
    "total_supplier_cost": "Supply cost of all units on the line",
    "margin": "Net revenue less supply cost",
    "margin_pct": "Margin as a share of net revenue, such as 0.25",
    "average_selling_point": "Net revenue for each unit",
    "unit_price": "Gross revenue for each unit",
    "net_unit_price": "Net revenue for each unit",
    "unit_cost": "Supply cost of one unit",
    "margin_per_unit": "Margin on each unit",
    "discount_rate": "Discount as a share of gross revenue",
    "discount_per_unit": "Discount on each unit",
    "price_to_list_ratio": "Gross price of a unit over its list price; 1 is list price",
    "discount_category": "High Discount above 10% of gross revenue, Medium above 5%, else Low",
    "pricing_strategy": "Premium Pricing above 1.2 times list price, Discount Pricing below 0.8, else Standard",
    "markup_ratio": "Gross revenue of the line over the supply cost of one unit",
    "utilization_rate": "Units on the line as a share of the supplier's stock",
    "margin_category": "High Margin above 30% of net revenue, Medium above 15%, else Low",
    "markup_category": "High Markup if one unit's cost is under 50% of the line's gross revenue, Medium under 70%, else Low",
    "availability_category": "High Availability if stock is over twice the line's units, Medium if over them, else Low",
    "order_size_category": "Large Order above 100 units on the line, Medium above 50, else Small",
    # Lanes, lead times and service
    "is_international_shipment": "True if customer and supplier are in different nations",
    "is_interregional_shipment": "True if customer and supplier are in different regions",
    "shipment_type": "Domestic within a nation, Intra-Regional within a region, else Inter-Regional",
    "is_international_order": "True if customer and supplier are in different nations",
    "is_interregional_order": "True if customer and supplier are in different regions",
    "order_geography_type": "Domestic within a nation, Intra-Regional within a region, else Inter-Regional",
    "is_target_period": "True if shipped in 1995 or 1996",
    "order_to_ship_season": "Same Season if ordered and shipped in one season, else Cross Season",
    "shipment_size_category": "Large Shipment above 100 units, Medium above 50, else Small",
    "profitability_flag": "Profitable if the margin is above 0, else Loss Making",
    "order_to_ship_days": "Days from order to shipment",
    "order_to_commit_days": "Days from order to promised delivery",
    "order_to_receipt_days": "Days from order to receipt",
    "commit_to_ship_days": "Days from promised delivery to shipment; negative if shipped earlier",
    "ship_to_receipt_days": "Days in transit, from shipment to receipt",
    "order_to_first_ship_days": "Days from order to its earliest shipment",
    "order_to_last_ship_days": "Days from order to its latest shipment",
    "order_to_first_commit_days": "Days from order to its earliest promised delivery",
    "order_to_last_commit_days": "Days from order to its latest promised delivery",
    "order_to_first_receipt_days": "Days from order to its earliest receipt",
    "order_to_last_receipt_days": "Days from order to its latest receipt",
    "first_commit_to_ship_days": "Days from earliest promised delivery to earliest shipment",
    "first_ship_to_receipt_days": "Days from earliest shipment to earliest receipt",
    "last_ship_to_receipt_days": "Days from latest shipment to latest receipt",
    "fulfillment_speed_category": "By days to (first) shipment: Fast up to 7, Standard up to 14, Slow up to 30, else Delayed",
    "commitment_accuracy_category": "By days shipped after the promise: On Time up to 3, Slightly Delayed up to 7, Delayed up to 14, else Significantly Delayed",
    "delivery_speed_category": "By days in transit: Fast up to 3, Standard up to 7, Slow up to 14, else Very Slow",
    "is_fast_fulfillment": "True if shipped within 7 days of the order",
    "is_on_time_commitment": "True if shipped at most 3 days after the promised day",
    "is_fast_delivery": "True if in transit for at most 3 days",
    "is_delayed_fulfillment": "True if shipped over 30 days after the order",
    "is_late_commitment": "True if shipped over 14 days after the promised day",
    "is_slow_delivery": "True if in transit for over 14 days",
    "is_returned": "True if the customer sent the line back",
    "is_filled": "True if the line's status is F",
    "priority_category": "High Priority for urgent and high orders, Medium for medium ones, else Low",
    "shipping_method_category": "Air Freight, Ground Transport, Mail Service, Sea Freight or Other, by means of transport",
    # Rollups of an order
    "line_item_count": "Lines in the order; 0 if it has none",
    "total_quantity": "Units on all lines of the order",
    "total_gross_revenue": "Gross revenue of all lines, before discount and tax",
    "total_discount_amount": "Discounts on all lines",
    "total_net_revenue": "Net revenue of all lines, after discount and before tax",
    "total_tax_amount": "Tax on all lines",
    "avg_line_quantity": "Mean units of a line, over lines with a quantity",
    "avg_line_revenue": "Mean gross revenue of a line, over lines with a price",
    "avg_quantity_per_line": "Units divided by the number of lines",
    "avg_revenue_per_line": "Gross revenue divided by the number of lines",
    "unique_products": "Different parts in the order",
    "unique_suppliers": "Different suppliers in the order",
    "shipping_methods_used": "Different means of transport in the order",
    "shipping_instructions_used": "Different delivery instructions in the order",
    "returned_lines": "Lines that were returned",
    "filled_lines": "Lines with status F",
    "order_discount_rate": "Discounts as a share of the order's gross revenue",
    "return_rate": "Share of the order's lines that were returned",
    "fill_rate": "Share of the order's lines that are filled",
    "order_return_rate": "Share of the order's lines that were returned",
    "order_fill_rate": "Share of the order's lines that are filled",
    "volume_category": "Large Volume above 300 units in the order, Medium above 100, else Small",
    "value_category": "High Value above 100,000 gross revenue in the order, Medium above 50,000, else Low",
    "order_complexity": "Complex Order above 10 lines, Standard above 5, else Simple",
    "complexity_category": "Complex Order above 10 lines, Standard above 5, else Simple",
    "product_diversity": "Multi-Product if the order has several parts, else Single Product",
    "product_diversity_category": "Multi-Product if the order has several parts, else Single Product",
    "supplier_diversity": "Multi-Supplier if several suppliers deliver, else Single Supplier",
    "supplier_diversity_category": "Multi-Supplier if several suppliers deliver, else Single Supplier",
    "is_large_volume_order": "True above 300 units",
    "has_returns": "True if any line was returned",
    "has_high_returns": "True if over 10% of lines were returned",
    "has_high_return_rate": "True if over 10% of lines were returned",
    "has_low_fill_rate": "True if under 80% of lines are filled",
    "is_multi_supplier_order": "True if several suppliers deliver",
    "is_multi_product_order": "True if the order has several parts",
    # Rollups of a customer or supplier
    "first_order_date_key": "Calendar day of the first order; NULL outside the calendar",
    "last_order_date_key": "Calendar day of the latest order; NULL outside the calendar",
    "first_order_date": "Day of the first order",
    "last_order_date": "Day of the latest order",
    "total_orders": "Number of different orders",
    "total_line_items": "Order lines over all time",
    "total_returned_lines": "Lines that were returned, over all time",
    "total_filled_lines": "Lines with status F, over all time",
    "years_active": "Different calendar years with an order",
    "months_active": "Different months of the year with an order, at most 12",
    "avg_order_value": "Gross revenue divided by the number of orders",
    "avg_order_quantity": "Units divided by the number of orders",
    "avg_quantity_per_line_item": "Units divided by the number of lines",
    "avg_revenue_per_line_item": "Gross revenue divided by the number of lines",
    "orders_per_year": "Orders divided by the years with an order",
    "revenue_per_year": "Gross revenue divided by the years with an order",
    "total_quantity_ordered": "Units that the customer ordered over all time",
    "unique_products_ordered": "Different parts that the customer ordered",
    "unique_suppliers_used": "Different suppliers that delivered to the customer",
    "customer_discount_rate": "Discounts as a share of the customer's gross revenue",
    "customer_return_rate": "Share of the customer's lines that were returned",
    "customer_fill_rate": "Share of the customer's lines that are filled",
    "customer_tier": "By gross revenue: Platinum above 500,000, Gold above 200,000, Silver above 100,000, Bronze above 50,000, else Standard",
    "volume_tier": "By units ordered: High Volume above 1,000, Medium above 500, Low above 100, else Minimal",
    "frequency_tier": "By orders: Frequent Buyer above 20, Regular above 10, Occasional above 5, else Infrequent",
    "portfolio_tier": "By different parts: Diverse Portfolio above 20, Varied above 10, Moderate above 5, else Limited",
    "is_large_volume_customer": "True above 300 units ordered",
    "is_high_value_customer": "True above 100,000 gross revenue",
    "is_long_term_customer": "True with orders in more than 2 calendar years",
    "total_quantity_supplied": "Units that the supplier delivered over all time",
    "unique_products_supplied": "Different parts that the supplier sold",
    "unique_customers_served": "Different customers who bought from the supplier",
    "total_products_available": "Different parts that the supplier offers",
    "total_available_quantity": "Units in stock over all of the supplier's offers",
    "avg_supply_cost": "Mean cost of a unit over the supplier's offers",
    "min_supply_cost": "Lowest cost of a unit among the supplier's offers",
    "max_supply_cost": "Highest cost of a unit among the supplier's offers",
    "total_inventory_value": "Stock times unit cost, summed over the supplier's offers",
    "supplier_discount_rate": "Discounts as a share of the supplier's gross revenue",
    "supplier_return_rate": "Share of the supplier's lines that were returned",
    "supplier_fill_rate": "Share of the supplier's lines that are filled",
    "product_utilization_rate": "Different parts sold over different parts offered",
    "supplier_tier": "By gross revenue: Platinum above 1,000,000, Gold above 500,000, Silver above 200,000, Bronze above 100,000, else Standard",
    "customer_reach_tier": "By customers: Wide Customer Base above 20, Moderate above 10, Limited above 5, else Narrow",
    "is_high_volume_supplier": "True above 1,000 units delivered",
    "is_high_value_supplier": "True above 500,000 gross revenue",
    "is_long_term_supplier": "True with orders in more than 2 calendar years",
    "has_broad_customer_base": "True above 10 different customers",
    # Lifetime value
    "total_revenue": "Net revenue of all the customer's orders",
    "simple_clv": "Expected net revenue of the next two years: mean order value times orders a year times 2",
    "is_high_value": "True above 50,000 net revenue",
    "is_frequent": "True above 5 orders",
    "is_high_aov": "True if a mean order brings over 1,000 net revenue",
    "estimated_profit": "Net revenue times the assumed profit rate of 20%",
    "profit_margin_pct": "Assumed profit rate in percent",
    "revenue_per_order": "Net revenue divided by the number of orders",
}

_SUPPLIER_BALANCE = {"account_balance": "Money on the supplier's account; negative if the supplier owes"}
_SUPPLIER_NATION = {"nation_key": "Identifies the nation where the supplier is based"}
_NATION = {"nation_key": "Identifies the nation that the row describes"}
_IN_TABLE = {
    "stg_nation": _NATION,
    "dim_geo": _NATION,
    "int_product_supplier_cost": _SUPPLIER_NATION,
    "fact_line_pricing_analysis": _SUPPLIER_NATION,
    "stg_supplier": _SUPPLIER_BALANCE,
    "dim_supplier": _SUPPLIER_BALANCE,
    "fact_supplier_performance": _SUPPLIER_BALANCE,
    "fact_customer_orders": {
        f"ship_{part}": text.format("the order's earliest shipment") for part, text in _CALENDAR.items()},
    "fact_customer_summary": {
        "avg_quantity_per_line": "Mean units of a line, over lines with a quantity",
        "avg_revenue_per_line": "Mean gross revenue of a line, over lines with a price",
    },
    "fact_supplier_summary": _SUPPLIER_BALANCE | {
        "avg_quantity_per_line": "Mean units of a line, over lines with a quantity",
        "avg_revenue_per_line": "Mean gross revenue of a line, over lines with a price",
        "volume_tier": "By units delivered: High Volume above 5,000, Medium above 2,000, Low above 500, else Minimal",
        "frequency_tier": "By orders: Frequent Supplier above 50, Regular above 20, Occasional above 10, else Infrequent",
    },
    "customer_lifetime_value": {
        "avg_order_value": "Net revenue divided by the number of orders",
        "orders_per_year": "Orders divided by the assumed two years of history",
        "revenue_per_year": "Net revenue divided by the assumed two years of history",
        "customer_tier": "By net revenue: Bronze below 10,000, Silver below 50,000, Gold below 100,000, else Platinum",
        "value_category": "By lifetime value: Low below 5,000, Medium below 20,000, High below 50,000, else Premium",
    },
}


def column_description(table: str, column: str) -> str:
    """What the column's values mean in ``table``; an error if nobody has described it."""
    own = _IN_TABLE.get(table, {})
    if column in own:
        return own[column]
    if column in _COLUMNS:
        return _COLUMNS[column]
    role, _, part = column.partition("_")
    if role in _ROLES and part in _CALENDAR:
        return _CALENDAR[part].format(_ROLES[role])
    raise KeyError(f"no description of {table}.{column}")
