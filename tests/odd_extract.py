"""A small source extract with many edge cases. All names, texts and files are synthetic.

Values are sampled from short lists of boundary values, ties and malformed inputs.
"""

import itertools
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

NAN, INFINITY = float("nan"), float("inf")

# Reporting window and retention boundaries, a leap day, a DST transition, and a future timestamp.
TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "2023-02-28 10:00",
        "2023-09-15 23:59:59",
        "2023-09-16 00:00",
        "2024-02-28 10:00",
        "2024-02-29 10:00",
        "2024-12-30 10:00",
        "2025-02-28 10:00",
        "2025-03-09 02:30",
        "2025-03-15 12:00",
        "2025-03-15 12:00:00.000001",
        "2025-08-15 23:59:59.999999",
        "2025-08-16 00:00",
        "2025-08-16 12:00",
        "2025-08-31 23:45",
        "2025-09-01 00:00",
        "2025-09-07 23:59:59",
        "2025-09-08 00:00",
        "2025-09-10 08:00",
        "2025-09-14 23:59:59.999999",
        "2025-09-15 00:00",
        "2025-09-15 11:00",
        "2025-10-20 09:00",
    )
]
EVENT_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, 900, 1800, 1800.000001, 3599.999999, 3600, 5400, 7200)
]
PRICES = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "0.02",
        "19.99",
        "499.99",
        "500",
        "2000",
        "4999.99",
        "5000",
        "-700",
    )
]
CATEGORIES = ["厨具", "户外", "", "\U0001f3d5", "～"]
BRANDS = ["Velo", "velo", "", "Öko", "a%s"]
NAMES = [
    "Velo 汤锅",
    "VELO 汤锅",
    "öko 100% tent",
    "ÖKO a_b",
    " ",
    "",
    'say "hi"\\\n\u2028',
    "\U0001f3d5 x.*",
    "～",
]
QUERIES = [
    None,
    "",
    " ",
    "velo",
    "VELO 汤锅",
    "汤锅\u3000velo\xa0velo",
    "öko",
    "%",
    "a_b",
    ".*",
    "锅 ",
    "x" * 500,
]
QUERIES += ["x" * 501, "\U0001f3d5" * 1000, "y" * 1001, "o " * 12]
CONTENTS = ["alpha beta", "alpha beta ", "汤锅 velo", "", "\U0001f3d5\U0001f3d5"]
METADATA = [
    "{}",
    '{"ingest_ms": 5}',
    '{"ingest_ms": 2.5e1}',
    '{"ingest_ms": "7"}',
    '{"ingest_ms": null}',
]
METADATA += [
    '{"ingest_ms": 9',
    '{"ingest_ms": 9} x',
    '[{"ingest_ms": 9}]',
    '{"a": {"ingest_ms": 9}}',
    "",
]
WIKI_TAGS = [
    None,
    "[]",
    ' [ "b" , "a\\"\\u4e2d", "b" ] ',
    '["a", 1]',
    '["a", null]',
    '"a"',
    "{}",
    '["a"',
    '["a"] x',
]
DOC_IDS = [
    "wiki_1",
    "wiki_2",
    "wiki_3",
    "wiki_4",
    "wiki_5",
    "wiki_6",
    "WIKI_7",
    "doc_1",
    "doc_2",
    "",
]

CSV_HEADER = "doc_id,title,content,source_type,tags,author"
DOCUMENT = {"doc_id": "d", "title": "", "content": " c\n\U0001f3d5"}
INVALID_FIELDS = [
    {"doc_id": 1},
    {"title": None},
    {"content": ""},
    {"source_type": "Wiki"},
    {"source_type": None},
]
INVALID_FIELDS += [
    {"tags": "a"},
    {"tags": ["a", 1]},
    {"tags": [None]},
    {"tags": None},
    {"author": None},
]
FILES = {
    "one.JSON": json.dumps(
        DOCUMENT
        | {"tags": ["a", "a"], "source_type": "api", "author": "", "extra": [1]}
    ),
    "many.json": json.dumps(
        [
            *(DOCUMENT | overrides for overrides in INVALID_FIELDS),
            1,
            None,
            [DOCUMENT],
            DOCUMENT,
        ]
    ),
    "repeated.json": '{"doc_id": 1, "doc_id": "", "title": "t", "content": "c", "Content": 5}',
    "nothing.json": "[]",
    "scalar.json": "null",
    "cut.json": json.dumps([DOCUMENT, DOCUMENT])[:-9],
    "two-values.json": "{} {}",
    "constant.json": '[{"doc_id": "d", "title": "t", "content": "c", "n": NaN}]',
    "empty.json": "",
    "plain.csv": f'{CSV_HEADER}\r\na,,c\\,,|x||y|x,\r\n\r\n"b","t ""q""","1,\n\n2",log,,me\n,t,c,,,\nshort,1\n \n""\n',
    "no-last-break.CSV": f'{CSV_HEADER}\n\na,t,c,TXT,,\na,t,c,,,,\na, t ,"""",txt,"",""',
    "open-quote.csv": f'{CSV_HEADER}\na,t,c,,,\nb,t,"never closed,,,\n',
    "after-quote.csv": f'{CSV_HEADER}\na,t,"c"x,,,\n',
    "header-only.csv": CSV_HEADER,
    "other-header.csv": f"{CSV_HEADER},more\na,t,c,,,,\n",
    "empty.csv": "",
    "notes.v2.TXT": "\u3000a\r\n\r\nb\n \nb\r\r\xa0\n\n\n\n\nc\x85\n\na",
    "long.txt": "\n\n".join(map(str, range(1002))),
    "blank.txt": " \n\n",
    ".txt": "no stem",
    "backup.json.bak": "[]",
    "no-ending": "text",
}


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        base_vectors = [
            [self.random.gauss(0.5, 0.5) for _ in range(64)] for _ in range(9)
        ]
        self.usable = [
            *base_vectors,
            [2 * x for x in base_vectors[0]],
            [-x for x in base_vectors[1]],
            [2.0**-7] + [0.0] * 63,
        ]
        self.broken = [
            [],
            [1.0] * 32,
            [0.0] * 64,
            *([value] + base_vectors[2][1:] for value in (NAN, INFINITY, None)),
        ]

    def any(self, *choices):
        return self.random.choice(choices)

    def mostly(self, common_values, *rare_values):
        return (
            self.any(*common_values)
            if self.random.random() < 0.85
            else self.any(*rare_values)
        )

    def id(self, upper_bound):
        return self.mostly(range(-1, upper_bound), 2**62, 3, 3)

    def time(self):
        return self.any(*TIMES) + self.any(timedelta(), self.any(*EVENT_GAPS))

    def optional_time(self):
        return self.mostly([self.time()], None)

    def vector(self):
        return self.mostly(self.usable, *self.broken)

    def user(self):
        return {
            "username": self.any(*NAMES),
            "gender": self.any("M", "F", "U", "m", "", None),
            "age": self.any(-1, 0, 30, 255, 256, None),
            "city": self.any("北城", "南城", " 南城", "", None),
            "register_time": self.optional_time(),
            "user_level": self.any(None, 3),
            "is_deleted": self.any(None, 0, 1),
        }

    def listing(self):
        return {
            "product_name": self.any(*NAMES),
            "category_1": self.any(*CATEGORIES),
            "category_2": self.any("配件", ""),
            "brand": self.any(*BRANDS),
            "price": self.any(*PRICES),
            "description": self.any(*NAMES, "适合送长辈"),
        }

    def product(self):
        null_fields = self.mostly(
            [{}],
            *({name: None} for name in ("category_1", "brand", "price", "description")),
        )
        return (
            self.listing()
            | null_fields
            | {
                "stock": self.any(None, -1, 0, 1, 9),
                "updated_time": self.optional_time(),
            }
        )

    def order(self):
        return {
            "order_status": self.mostly(
                ["paid", "shipped", "completed", "created", "cancelled"],
                "Paid",
                "",
                None,
            ),
            "payment_type": self.any(None, "card"),
            "order_time": self.optional_time(),
            "payment_time": self.any(None, self.time()),
        }

    def line(self):
        return {
            "quantity": self.mostly([1, 2], 0, -1, None, 100_000),
            "price": self.mostly(PRICES, None, PRICES[1]),
            "created_time": self.optional_time(),
        }

    def action(self):
        return {
            "user_id": self.id(4),
            "product_id": self.id(12),
            "behavior_type": self.mostly(
                ["view", "click", "cart", "favorite"], "View", "", None
            ),
            "behavior_time": self.optional_time(),
            "source": self.mostly(["web", None], "web ", ""),
        }

    def change(self, change_id):
        line_ids = {
            "detail_id": self.id(90),
            "order_id": self.id(170),
            "product_id": self.id(40),
        }
        table, fields = self.any(
            ("ods_user_info", {"user_id": self.id(35), "user_row": self.user()}),
            (
                "ods_product_info",
                {"product_id": self.id(45), "product_row": self.product()},
            ),
            (
                "ods_order_info",
                {
                    "order_id": self.id(170),
                    "user_id": self.id(30),
                    "order_row": self.order(),
                },
            ),
            ("ods_order_detail", line_ids | {"detail_row": self.line()}),
        )
        null_fields = self.mostly([{}], *({name: None} for name in fields))
        operation = self.mostly(
            ["insert", "update", "update", "delete"], "ddl", "UPDATE", "update"
        )
        entry = {
            "change_id": change_id,
            "source_table": table,
            "op": operation,
            "commit_time": self.time(),
        }
        return entry | fields | null_fields

    def chunk(self):
        doc_id = self.any(*DOC_IDS)
        return {
            "doc_id": doc_id,
            "chunk_id": f"{doc_id}_chunk_{self.any(0, 2, 10)}",
            "content": self.any(*CONTENTS),
            "embedding": self.vector(),
            "title": self.any(*NAMES),
            "author": self.any("ann", "Ann", ""),
            "source_type": self.mostly(["wiki", "log"], "Wiki", ""),
            "tags": self.any([], ["a"], ["b", "a", "a"], [None], [""]),
            "metadata": self.any(*METADATA),
            "created_at": self.time(),
            "updated_at": self.time(),
            "version": self.any(1, 2),
            "is_deleted": self.any(0, 0, 0, 0, 1, 2),
        }

    def page(self):
        return {
            "title": self.any(*NAMES),
            "content": self.any(*CONTENTS[:2]),
            "author": self.any(None, "ann"),
            "status": self.any(
                "published", "published", "published", "draft", "Published", None
            ),
        }

    def logged_search(self):
        return {
            "query_text": self.any("velo", "Velo", "velo ", ""),
            "query_vector": self.vector(),
            "filters": "{}",
            "top_k": 10,
            "result_count": 1,
            "latency_ms": self.any(0, 5, 7, 2**31 - 1),
            "cache_hit": self.any(0, 1),
            "logged_at": self.time(),
        }

    def request(self):
        filters = {
            "category_1": self.any(*CATEGORIES),
            "category_2": self.any("配件", ""),
            "brand": self.any(*BRANDS),
            "min_price": float(self.any(*PRICES)),
            "max_price": float(self.any(*PRICES)),
            "source_type": self.any("wiki", ""),
            "tags": self.any([], ["a"], [None], ["", "b", None]),
            "author": self.any("ann", ""),
        }
        filters = {
            name: value
            for name, value in filters.items()
            if self.random.random() < 0.25
        }
        date_filters = {
            name: self.any(None, self.time(), self.time())
            for name in ("date_from", "date_to")
        }
        other_endpoints = [
            "product_vectorize",
            "user_recommend",
            "user_portrait",
            "document_get",
        ]
        return {
            "endpoint": self.any(
                "product_search",
                "document_search",
                "product_recommend",
                self.any(*other_endpoints),
            ),
            "requested_at": self.time(),
            "user_id": self.mostly([self.id(34)], None),
            "product_id": self.mostly([self.id(48)], None),
            "doc_id": self.any(None, "unknown", *DOC_IDS),
            "query_text": self.any(*QUERIES),
            "query_vector": self.mostly([self.vector()], None),
            "search_mode": self.any(None, "vector", "keyword", "hybrid", "Hybrid"),
            "top_k": self.mostly([None, 1, 3, 20], 0, 21, 50, 51, 100, 101),
            "filters": self.any(None, filters | date_filters, filters | date_filters),
            "rerank": self.any(None, True, False),
            "exclude_same_category": self.any(None, True, False),
        }

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 5)
        return self.random.sample(rows, len(rows))


def make_edge_case_tables(seed=0):
    """Generate rows for all source tables, with unique keys and non-null required columns as in a real extract."""
    generator = _DataGenerator(seed)
    products = [{"product_id": key} | generator.product() for key in range(40)]
    items = [
        {"product_id": generator.id(45), "created_at": generator.any(*TIMES[:3])}
        | generator.listing()
        for _ in range(70)
    ]
    items += [
        product | {"created_at": TIMES[5]}
        for product in products[:12]
        if None not in product.values()
    ]
    delete_requests = [
        generator.request() | {"endpoint": "document_delete", "doc_id": key}
        for key in ("doc_1", "doc_1", "", None)
    ]
    requests = [*(generator.request() for _ in range(300)), *delete_requests]
    return {
        "ods_user_info": [
            {"user_id": key} | generator.user() for key in (*range(30), 2**62)
        ],
        "ods_product_info": products,
        "ods_order_info": [
            {"order_id": key, "user_id": generator.id(25)} | generator.order()
            for key in range(150)
        ],
        "ods_order_detail": [
            {"id": key, "order_id": generator.id(155), "product_id": generator.id(42)}
            | generator.line()
            for key in range(400)
        ],
        "ods_user_behavior": [
            {"id": key} | generator.action() for key in range(-5, 600)
        ],
        "ods_change_log": generator.with_copies(
            [generator.change(key) for key in range(300)]
        ),
        "semantic_product": [
            {"insert_seq": key, "embedding": generator.vector()} | item
            for key, item in enumerate(items)
        ],
        "wiki_documents": [
            {"id": key, "tags": tags} | generator.page()
            for key, tags in zip(range(18), itertools.cycle(WIKI_TAGS))
        ],
        "doc_chunks": [{"insert_seq": key} | generator.chunk() for key in range(70)],
        "query_logs": generator.with_copies(
            [{"query_id": f"q{key}"} | generator.logged_search() for key in range(250)]
        ),
        "import_files": [
            {"file_name": name, "content": content, "received_at": generator.time()}
            for name, content in FILES.items()
        ],
        "api_requests": [
            {"request_id": key} | request for key, request in enumerate(requests)
        ],
    }
