"""Tests on a synthetic dataset of three users and four products, with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martloom.queries import customers, sales
from tests.support import write_extract

NOW = datetime(2030, 3, 31, 8)

PRODUCTS = [
    (1, "tent", "camping", "Peak", 2500),
    (2, "lamp", "camping", "Glow", 80),
    (3, "piano", "music", "Peak", 9000),
    (4, "drum", "music", "Beat", 600),
]

# (order_id, user_id, status, order_date, [(product_id, quantity, unit_price), ...])
ORDERS = [
    (1, 10, "completed", date(2030, 3, 28), [(1, 2, 2400), (2, 1, 80)]),
    (2, 10, "cancelled", date(2030, 3, 28), [(3, 1, 9000)]),
    (3, 20, "created", date(2030, 3, 29), [(2, 1, 80)]),
    (4, 10, "paid", date(2030, 3, 31), [(2, 3, 70)]),
    (5, 20, "shipped", date(2029, 12, 1), [(4, 2, 600)]),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on the example data and collects the given columns as sorted tuples."""
    order_lines = [(order[0], *line) for order in ORDERS for line in order[-1]]
    tables = {
        "ods_user_info": [
            {"user_id": user, "username": f"user {user}"} for user in (10, 20, 30)
        ],
        "ods_product_info": [
            {
                "product_id": key,
                "product_name": name,
                "category_1": category,
                "brand": brand,
                "price": Decimal(price),
            }
            for key, name, category, brand, price in PRODUCTS
        ],
        "ods_order_info": [
            {
                "order_id": key,
                "user_id": user,
                "order_status": status,
                "order_time": datetime.combine(day, NOW.time()),
            }
            for key, user, status, day, _ in ORDERS
        ],
        "ods_order_detail": [
            {
                "id": key,
                "order_id": order,
                "product_id": product,
                "quantity": quantity,
                "price": Decimal(price),
            }
            for key, (order, product, quantity, price) in enumerate(order_lines)
        ],
    }
    extract_dir = write_extract(tmp_path_factory.mktemp("example"), tables)
    return lambda query, *columns: sorted(
        map(tuple, query(spark, extract_dir, NOW).selectExpr(*columns).collect())
    )


def test_dashboard_keeps_zero_gmv_day_and_reports_zero_growth_after_it(answer):
    columns = [
        "day(dt)",
        "gmv",
        "order_count",
        "user_count",
        "product_count",
        "gmv_mom",
    ]
    rows = answer(sales.gmv_dashboard, *columns)
    assert rows == [
        (28, 4880, 2, 1, 3, 0),
        (29, 0, 1, 1, 1, -100),
        (31, 210, 1, 1, 1, 0),
    ]


def test_user_profiles_count_all_orders_but_sum_only_paid_amounts(answer):
    columns = [
        "user_id",
        "recency",
        "frequency",
        "monetary",
        "avg_order_amount",
        "rfm_score",
        "user_type",
    ]
    assert answer(customers.user_portrait, *columns) == [
        (10, 0, 3, 5090, (4880 / 2 + 210) / 2, 3.5, "重要发展客户"),
        (20, 2, 2, 1200, 600, 1.9, "一般发展客户"),
        (30, None, 0, 0, 0, 0, "一般发展客户"),
    ]
    assert answer(
        customers.user_portrait,
        "user_id",
        "prefer_category",
        "prefer_brand",
        "prefer_price_range",
    ) == [
        (10, ["camping"], ["Glow", "Peak"], "中端"),
        (20, ["music"], ["Beat"], "中端"),
        (30, [], [], "大众"),
    ]


def test_recommendation_score_sums_category_brand_and_price_scores(answer):
    rows = answer(
        customers.product_recommend,
        "user_id",
        "rank",
        "product_name",
        "recommend_score",
        "recommend_reason",
    )
    assert rows[:4] == [
        (10, 1, "tent", 0.8, "您喜欢的品牌「Peak」在「camping」类目"),
        (10, 2, "lamp", 0.8, "您喜欢的品牌「Glow」在「camping」类目"),
        (10, 3, "piano", 0.4, "您喜欢的品牌「Peak」推荐"),
        (10, 4, "drum", 0.3, "热门商品推荐"),
    ]
    assert rows[5] == (20, 2, "piano", 0.5, "根据您对「music」的偏好推荐")
    assert [row[2:4] for row in rows[8:]] == [
        ("lamp", 0.3),
        ("tent", 0.1),
        ("piano", 0.1),
        ("drum", 0.1),
    ]
