"""Build small source tables by hand for edge-case tests.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from deliverlens.sources.tables import SCHEMAS, SourceTables


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def order(order_id: str, customer_id: str = "c1", status: str = "delivered",
          purchase: str = "2022-03-01 10:00:00", delivered: str | None = "2022-03-05 10:00:00",
          estimate: str = "2022-03-10 00:00:00") -> dict:
    return {
        "order_id": order_id, "customer_id": customer_id, "order_status": status,
        "order_purchase_timestamp": ts(purchase), "order_approved_at": ts(purchase),
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": ts(delivered) if delivered else None,
        "order_estimated_delivery_date": ts(estimate),
    }


def item(order_id: str, n: int = 1, product_id: str = "p1", seller_id: str = "s1",
         price: float | None = 10.0, freight: float | None = 2.0) -> dict:
    return {"order_id": order_id, "order_item_id": n, "product_id": product_id,
            "seller_id": seller_id, "shipping_limit_date": ts("2022-03-02 00:00:00"),
            "price": price, "freight_value": freight}


def payment(order_id: str, seq: int = 1, kind: str | None = "credit_card",
            installments: int = 1, value: float | None = 12.0) -> dict:
    return {"order_id": order_id, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": value}


def review(order_id: str, review_id: str = "r1", score: int | None = 5) -> dict:
    return {"review_id": review_id, "order_id": order_id, "review_score": score,
            "review_comment_title": None, "review_comment_message": None,
            "review_creation_date": ts("2022-03-06 00:00:00"), "review_answer_timestamp": None}


def customer(customer_id: str = "c1", person: str | None = None, state: str | None = "SP",
             city: str | None = "sao paulo") -> dict:
    return {"customer_id": customer_id, "customer_unique_id": person or f"u-{customer_id}",
            "customer_zip_code_prefix": 1000, "customer_city": city, "customer_state": state}


def seller(seller_id: str = "s1", state: str | None = "SP") -> dict:
    return {"seller_id": seller_id, "seller_zip_code_prefix": 2000, "seller_city": "x",
            "seller_state": state}


def product(product_id: str = "p1", category: str | None = "brinquedos") -> dict:
    return {"product_id": product_id, "product_category_name": category,
            "product_name_length": None, "product_description_length": None,
            "product_photos_qty": None, "product_weight_g": None, "product_length_cm": None,
            "product_height_cm": None, "product_width_cm": None}


def translation(name: str = "brinquedos", english: str = "toys") -> dict:
    return {"product_category_name": name, "product_category_name_english": english}


def tables(spark, market_orders=(), order_items=(), order_payments=(), order_reviews=(),
           customers=(customer(),), sellers=(seller(),), products=(product(),),
           category_translation=(translation(),)) -> SourceTables:
    given = dict(market_orders=market_orders, order_items=order_items,
                 order_payments=order_payments, order_reviews=order_reviews,
                 customers=customers, sellers=sellers, products=products,
                 category_translation=category_translation)
    return SourceTables(**{
        name: spark.createDataFrame([tuple(r[f.name] for f in SCHEMAS[name].fields) for r in rows],
                                    SCHEMAS[name])
        for name, rows in given.items()
    })
