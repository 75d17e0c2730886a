"""Generate random low-cardinality tenant data with frequent collisions, missing values and ties.

The data includes names that repeat or differ only in case, orphaned foreign keys, duplicate rows
and frequent nulls in nullable fields. All of it, including addresses and malformed text, is synthetic.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime

from tests.tenants import (
    make_fetch,
    item,
    timestamp_at,
    payload,
    make_poll,
    make_request,
    make_response,
    workspace,
)

NAMES = ["Sales", "sales", "Sales ", "", 'Ünï "q" \\ %s']
TABLES = ["Calendar", "calendar", "O'Neil [x]"]
OBJECTS = ["A", "B", "C", "D", "a", "b]", "x [A", "H.A", "数"]
MODELS = [f"m{n}" for n in range(9)]
REPORTS = [f"r{n}" for n in range(24)]
LAKEHOUSES = ["l0", "l1", "l2", "l3"]
WORKSPACES = ["w0", "w1", "w2"]
ENDPOINTS = ["e0", "E0", "e1", "e2"]
PAGE_SIZES = [(320, 240), (816, 1056), (960, 720), (1280.0, 720), (320.5, 240)]
PATHS = [
    "a/b.csv",
    "b.parquet",
    "b.CSV",
    ".csv",
    "a.b/c",
    "..a.csv",
    "a.csv/",
    "a.",
    "a.csv\n",
]
STATUSES = ["InProgress", "Completed", "Failed", "Cancelled", "completed"]


class RandomTenantGenerator(random.Random):
    """Generate random table rows and JSON documents for a tenant."""

    def maybe(self, values, null_probability: float = 0.12):
        return None if self.random() < null_probability else self.choice(values)

    def some(self, factory: Callable, max_count: int = 4) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def entries(self, max_count: int, **fields) -> list | None:
        def make_entry() -> dict | None:
            return self.maybe(
                [{name: self.maybe(values) for name, values in fields.items()}], 0.05
            )

        return self.maybe([self.some(make_entry, max_count)])

    def partly(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def text(self, document: object) -> str:
        json_text = json.dumps(document, ensure_ascii=False)
        return (
            json_text
            if self.random() < 0.9
            else json_text[: self.randrange(len(json_text))]
        )

    def repeated(self, rows: list[dict], *key_columns: str) -> list[dict]:
        """Deduplicate rows by key, add random exact duplicates and shuffle the result."""
        unique_rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        rows = unique_rows + self.choices(unique_rows, k=len(unique_rows) // 3)
        return self.sample(rows, len(rows))

    def literal(self, *values: str) -> dict:
        return {"expr": {"Literal": self.partly(Value=self.choice(values))}}

    def field(self, source_key: str) -> dict:
        def make_field_ref(name_key: str = "Property") -> dict:
            source = self.partly(
                **{source_key: self.choice(TABLES if source_key == "Entity" else "st")}
            )
            object_name = "H" if name_key == "Hierarchy" else self.choice(OBJECTS)
            return self.partly(
                Expression={"SourceRef": source}, **{name_key: object_name}
            )

        aggregation = {"Expression": {"Column": make_field_ref()}}
        variants = {
            "Column": make_field_ref(),
            "Measure": make_field_ref(),
            "HierarchyLevel": self.partly(
                Level="A", Expression={"Hierarchy": make_field_ref("Hierarchy")}
            ),
            "Aggregation": aggregation,
            "SparklineData": self.partly(
                Measure=self.partly(Measure=make_field_ref(), Aggregation=aggregation),
                Groupings=self.some(lambda: {"Column": make_field_ref()}, 2),
            ),
        }
        return dict(self.sample(list(variants.items()), self.choice([0, 1, 1, 1, 2])))

    def filters(self) -> list:
        return self.some(
            lambda: self.partly(
                name=self.choice(NAMES),
                type="Advanced",
                isHiddenInViewMode=self.maybe([True, False]),
                isLockedInViewMode=self.maybe([True, False]),
                expression=self.field("Entity"),
            ),
            2,
        )

    def visual_config(self) -> dict:
        def make_projection() -> dict:
            query_ref = f"{self.choice(TABLES[:2])}.{self.choice(OBJECTS)}"
            return self.partly(queryRef=query_ref, active=self.maybe([True, False]))

        def make_table_alias() -> dict:
            return self.partly(Name=self.choice("st"), Entity=self.choice(TABLES[:2]))

        slicer_mode = self.literal("'Basic'", "'Dropdown'", "x")
        single_visual = self.partly(
            visualType=self.choice(["slicer", "table", "custom1"]),
            display={"mode": self.maybe(["hidden", "Hidden"])},
            showAllRoles=self.some(lambda: self.choice(["Values", "Y"]), 2),
            vcObjects=self.partly(
                title=[{"properties": {"text": self.literal("'It''s 数'", "'", "")}}],
                general=[{"properties": {"altText": self.literal("'alt'", "''")}}],
            ),
            objects={"data": [{"properties": {"mode": slicer_mode}}]},
            projections=self.partly(
                Y=self.some(make_projection, 8), Values=self.some(make_projection, 8)
            ),
            prototypeQuery=self.partly(
                From=self.some(make_table_alias, 3),
                Select=self.some(lambda: self.field("Source"), 2),
            ),
        )
        config = self.partly(
            name=self.choice(["v0", "v1", "v2"]),
            layouts=self.some(
                lambda: {"position": {"tabOrder": self.maybe([0, 7.9])}}, 2
            ),
            singleVisual=single_visual,
        )
        return config | {
            "singleVisualGroup": {"isHidden": self.maybe([True, False], 0.7)}
        }

    def page_config(self) -> dict:
        def make_fill() -> list:
            colour = self.choice([self.literal("'#FFF'")["expr"], {}])
            colour |= self.choice([{"ThemeDataColor": {"ColorId": 2}}, {}])
            image = {
                "image": {
                    "url": {"expr": {"ResourcePackageItem": {"ItemName": "i.png"}}}
                }
            }
            solid = {"solid": {"color": {"expr": colour}}}
            return [{"properties": self.partly(color=solid, image=image)}]

        alignment = self.literal("'Middle'", "'")
        return self.partly(
            visibility=self.maybe([0, 1, 1.5]),
            relationships=self.some(
                lambda: self.partly(source="v0", target="v1", type=self.randint(-1, 4)),
                2,
            ),
            objects=self.partly(
                background=make_fill(),
                outspace=make_fill(),
                displayArea=[{"properties": {"verticalAlignment": alignment}}],
            ),
        )

    def page(self) -> dict:
        def make_visual_container() -> dict:
            geometry = {
                name: self.choice([0, -2.5, 10])
                for name in "x y z width height".split()
            }
            config = self.text(self.visual_config())
            filters = self.text(self.filters())
            return self.partly(**geometry, config=config, filters=filters)

        width, height = self.choice(PAGE_SIZES)
        return self.partly(
            name=self.choice(["p0", "p1"]),
            displayName=self.maybe(NAMES),
            width=width,
            height=height,
            displayOption=self.choice([1, 3]),
            config=self.text(self.page_config()),
            filters=self.text(self.filters()),
            visualContainers=self.some(
                lambda: self.maybe([make_visual_container()], 0.05), 3
            ),
        )

    def report(self) -> dict:
        def make_visual_state() -> dict:
            return {
                "singleVisual": {
                    "display": self.partly(mode=self.choice(["hidden", "shown"]))
                }
            }

        def make_bookmark() -> dict:
            page = self.partly(
                visualContainers=self.partly(
                    v0=make_visual_state(), v9=self.maybe([make_visual_state()])
                )
            )
            exploration = self.partly(
                activeSection="p0", sections=self.partly(p0=page, p1=page)
            )
            return self.partly(name="b", displayName="B", explorationState=exploration)

        def make_resource_package() -> dict:
            files = self.entries(2, name=NAMES, path=NAMES)
            return self.partly(
                resourcePackage=self.partly(type=self.randint(0, 2), items=files)
            )

        return self.partly(
            publicCustomVisuals=self.some(
                lambda: self.maybe(["custom1", "custom2", "Group"]), 3
            ),
            resourcePackages=self.some(make_resource_package, 3),
            config=self.text(self.partly(bookmarks=self.some(make_bookmark, 2))),
            filters=self.text(self.filters()),
            sections=self.some(lambda: self.maybe([self.page()], 0.05), 3),
        )

    def model_file(self) -> dict:
        measures = [
            self.entries(3, name=OBJECTS, expression=["1", ["a", "b"]])
            for _ in range(3)
        ]
        model = self.partly(
            defaultMode="import",
            directLakeBehavior="automatic",
            relationships=self.some(dict),
            tables=self.entries(
                3, name=TABLES, columns=[[], [{}, None]], measures=measures
            ),
        )
        return self.partly(compatibilityLevel=1604, model=model)

    def culture(self) -> dict:
        def make_term_properties() -> dict | None:
            properties = {
                "Type": self.maybe(["Noun", "Verb"], 0.3),
                "State": self.maybe(["Authored", "Deleted"], 0.3),
                "Weight": self.maybe([0.125, 0.994, 1], 0.3),
                "LastModified": self.maybe(
                    ["2025-01-02T03:04:05.678+02:00", "not set"]
                ),
            }
            return self.maybe(
                [dict(self.sample(list(properties.items()), self.randint(0, 4)))]
            )

        def make_term_entry() -> dict:
            terms = self.sample(
                ["cost", "Cost", "COST", "Ärger", "ärger "], self.randint(0, 3)
            )
            return {term: make_term_properties() for term in terms}

        def make_entity() -> dict:
            binding = self.partly(
                ConceptualEntity=self.choice(TABLES),
                ConceptualProperty=self.maybe([*OBJECTS, "H"]),
            )
            return self.partly(
                Definition={"Binding": binding}, Terms=self.some(make_term_entry)
            )

        entities = {f"entity{n}": self.maybe([make_entity()]) for n in range(5)}
        return self.partly(Language=self.maybe(["en-US", "de-DE"]), Entities=entities)

    def formula(self) -> str:
        fragments = [f"[{name}]" for name in OBJECTS] + [
            "]",
            "[",
            "\n\t",
            "'Calendar'",
            "\r<b>",
        ]
        return "".join(self.choices(fragments, k=self.randint(0, 3)))

    def catalog(self, model_id: str) -> dict:
        formulas = [self.formula() for _ in range(4)]
        connections = [f'Sql("host", "{endpoint}")' for endpoint in ENDPOINTS] + [
            '"" "open'
        ]
        rules = [
            self.entries(2, table_name=TABLES, filter_expression=formulas)
            for _ in range(3)
        ]
        return {
            "model_id": model_id,
            "partition_list": self.entries(
                12,
                table_name=TABLES,
                partition_name=["p", "q"],
                storage_mode=["DirectLake", "directlake"],
                source_query=[*TABLES, "a\n\tb"],
            ),
            "measure_list": self.entries(
                9, table_name=TABLES, measure_name=OBJECTS, measure_expression=formulas
            ),
            "hierarchy_list": self.entries(
                3, table_name=TABLES, hierarchy_name=["H", "A"], level_name=OBJECTS[:2]
            ),
            "relationship_list": self.entries(
                14,
                from_table=TABLES + ["X", "Y"],
                from_column=OBJECTS[:2],
                to_table=TABLES + ["X", "Y"],
                to_column=OBJECTS[:2],
                is_active=[True, True, True, False],
            ),
            "perspective_list": self.entries(
                12,
                perspective_name=["P", "P", "p"],
                object_type=["Column", "Column", "Table"],
                table_name=TABLES,
                object_name=OBJECTS,
            ),
            "expression_list": self.entries(
                5, expression_name=["DatabaseQuery"], expression_text=connections
            ),
            "fallback_list": self.entries(
                8, table_name=TABLES, fallback_reason=range(-1, 8)
            ),
            "datasource_list": self.entries(
                3, gateway_id=["g0", "g1", "g9"], datasource_id="de"
            ),
            "role_list": self.entries(
                3, role_name=NAMES, member_list=[[], ["a", None, "a"]], rule_list=rules
            ),
            "culture_list": self.entries(
                3, linguistic_json=[self.text(self.culture()) for _ in range(2)]
            ),
            "annotation_list": self.entries(2, table_name=TABLES),
        }

    def definitions(self) -> list[dict]:
        rows = []
        for report_id in [*REPORTS[1:], "unlisted"]:
            document = self.report()
            for _ in range(self.randint(1, 4)):
                if self.random() < 0.4:
                    document = self.report()
                text = self.text(document).replace(
                    '"x": 10', self.choice(['"x": 10.0', '"x": 11'])
                )
                row = make_fetch(
                    report_id, self.randint(0, 150), self.maybe([payload(text)], 0.05)
                )
                rows.append(row | {"workspace_id": self.choice(WORKSPACES)})
        for _ in range(14):
            content = self.maybe([payload(self.text(self.model_file()))])
            rows.append(
                make_fetch(
                    self.choice(MODELS), self.randint(0, 5), content, "model.bim"
                )
            )
        return self.repeated(rows, "item_id", "file_path", "fetched_at")

    def responses(self) -> list[dict]:
        def make_lakehouse_body() -> dict:
            endpoint = self.partly(connectionString="host", id=self.choice(ENDPOINTS))
            properties = self.partly(
                oneLakeTablesPath="t", sqlEndpointProperties=endpoint
            )
            return self.partly(displayName="L", properties=properties)

        def make_list_body_factory(list_key: str, **fields) -> Callable[[], dict]:
            return lambda: {list_key: self.entries(5, **fields)}

        endpoints = {
            "lakehouse": (LAKEHOUSES, make_lakehouse_body),
            "lakehouse_tables": (
                LAKEHOUSES,
                make_list_body_factory("data", name=TABLES, location=NAMES),
            ),
            "storage_accounts": (
                WORKSPACES,
                make_list_body_factory("value", id="ab", isEnabled=[True, False]),
            ),
            "gateway_datasources": (
                ["g0", "g1"],
                make_list_body_factory(
                    "value", id="de", credentialType=["OAuth2", "Basic"]
                ),
            ),
        }
        status_codes = [200, 200, 500]
        rows = [
            make_response(
                0,
                endpoint,
                self.maybe(resource_ids),
                self.maybe([self.text(make_body())], 0.05),
            )
            | {
                "fetched_at": timestamp_at(self.randint(0, 2)),
                "http_status": self.choice(status_codes),
            }
            for endpoint, (resource_ids, make_body) in endpoints.items()
            for _ in range(14)
        ]
        guardrails_html = """<table><tr><th>Max memory (GB)<th>SKUs<th>Row groups per table
            <th>Rows per table (millions)
            <tr><td>0<td>C2/C4/C2<td> <b>2</b> <td>1,000.5<tr><td>Unlimited<td>C8<td></table>"""
        rows.append(make_response(0, "guardrails", None, guardrails_html))
        return [
            row | {"response_id": n}
            for n, row in enumerate(self.sample(rows, len(rows)))
        ]

    def requests(self) -> list[dict]:
        job_types = """rebind_report clear_cache warm_perspective assign_capacity add_user create_measure
            update_measure refresh create_model create_blank_model load_table""".split()
        argument_choices = {
            "model_name": NAMES,
            "report_name": NAMES,
            "capacity_name": NAMES,
            "role_name": NAMES,
            "table_name": [*TABLES, "X"],
            "measure_name": OBJECTS[:3],
            "measure_expression": ["1", "2", ""],
            "perspective_name": ["P", "p"],
            "add_keys": [True, False],
            "refresh_type": ["full", "dataOnly", "Full"],
            "compatibility_level": [1500],
            "lakehouse_id": LAKEHOUSES,
            "source_path": PATHS,
            "load_mode": ["Append", "Overwrite", "append"],
            "user_email": ["ann@example.test", "ANN@example.test", " ann@example.test"],
            "file_text": ["[]", "", "{} ", "{} x", '{"a": "' + "数" * 99 + '"}'],
        }
        rows = [
            make_request(n, self.randint(0, 9), self.choice(job_types))
            | {name: self.maybe(values) for name, values in argument_choices.items()}
            | {
                "workspace_id": self.choice([*WORKSPACES, "gone"]),
                "refresh_objects": self.entries(
                    3, table_name=TABLES, partition_name=["p", "q", None]
                ),
            }
            for n in range(2500)
        ]
        return self.repeated(rows, "request_id")

    def storage(self) -> dict[str, list[dict]]:
        def make_storage_column() -> dict:
            return {
                "model_id": self.choice(MODELS),
                "dimension_name": self.choice([*TABLES, "X"]),
                "attribute_name": self.choice(OBJECTS),
                "column_type": self.choice(["BASIC_DATA", "BASIC_DATA", "INDEX"]),
                "measure_group_name": self.choice(TABLES),
                "datatype": self.maybe(["text"]),
                "isrownumber": self.random() < 0.1,
                "dictionary_size": self.maybe([0, 5, 2**33]),
                "dictionary_isresident": self.maybe([True, True, False]),
                "dictionary_temperature": self.maybe([0.0, 0.5, 2.0]),
                "dictionary_last_accessed": self.maybe([timestamp_at(0.000001)]),
            }

        def make_segment() -> dict:
            suffix = f"({self.randint(0, 9)})"
            suffixes = [suffix] * 5 + [f"(kg) {suffix}", "(007)"]
            suffixes += [f"{suffix}\n", "(", f"({'9' * 19})"]
            prefix = self.choice(["", "", "", "H$", "H$", "R$", "U$", "h$"])
            return {
                "model_id": self.choice(MODELS[1:]),
                "dimension_name": self.choice(TABLES),
                "table_id": f"{prefix}T {self.choice(suffixes) if prefix else self.choice('12')}",
                "column_id": f"C {self.choice(suffixes)}",
                "segment_number": self.randint(0, 3),
                "used_size": self.maybe([0, 3, 70, 2**35]),
                "records_count": self.maybe([1, 10**9]),
            }

        column_key = ("model_id", "dimension_name", "attribute_name", "column_type")
        segment_key = ("model_id", "table_id", "column_id", "segment_number")
        return {
            "storage_columns": self.repeated(
                [make_storage_column() for _ in range(500)], *column_key
            ),
            "column_segments": self.repeated(
                [make_segment() for _ in range(900)], *segment_key
            ),
        }

    def polls(self) -> list[dict]:
        rows = [
            make_poll(
                f"f{self.randrange(70)}",
                self.randint(0, 9) + 0.25,
                self.maybe(STATUSES, 0.3),
                model_id=self.choice(MODELS),
                refresh_type=self.choice(["full", "calculate"]),
                started_at=timestamp_at(self.randint(0, 3)),
            )
            for _ in range(200)
        ]
        return self.repeated(rows, "refresh_id", "polled_at")

    def sales(self) -> dict[str, list[dict]]:
        def make_keyed_rows(key_column: str, count: int, **fields) -> list[dict]:
            return [
                {key_column: n}
                | {name: self.maybe(values, 0.2) for name, values in fields.items()}
                for n in range(count)
            ]

        amounts = [0.0, -0.0, 0.25, 8.0]
        dates = [datetime(2000, 1, 1), datetime(1999, 12, 31, 23)]
        line_items = make_keyed_rows(
            "l_orderkey",
            90,
            l_partkey=range(6),
            l_suppkey=range(5),
            l_quantity=[*amounts, None, None],
            l_extendedprice=amounts,
            l_discount=[*amounts, None, None],
            l_returnflag=NAMES,
            l_linestatus="FO",
            l_shipdate=dates,
        )
        return {
            "region": make_keyed_rows("r_regionkey", 2, r_name=NAMES),
            "nation": make_keyed_rows(
                "n_nationkey", 4, n_name=NAMES, n_regionkey=range(3)
            ),
            "supplier": make_keyed_rows("s_suppkey", 4, s_nationkey=range(5)),
            "part": make_keyed_rows("p_partkey", 5, p_type=NAMES),
            "customer": make_keyed_rows(
                "c_custkey", 12, c_name=NAMES, c_nationkey=range(5), c_mktsegment=NAMES
            ),
            "orders": make_keyed_rows(
                "o_orderkey",
                30,
                o_custkey=range(3, 14),
                o_orderstatus="FP",
                o_totalprice=amounts,
                o_orderdate=dates,
                o_orderpriority=NAMES,
            ),
            "lineitem": [
                line_item | {"l_orderkey": self.randint(4, 32)}
                for line_item in line_items
            ]
            + line_items[:5] * 2,
        }

    def list_rebinds(self) -> list[dict]:
        workspace_refs = [*WORKSPACES, *NAMES, "gone"]
        rows = [
            make_request(
                request_id,
                self.randrange(9),
                "",
                workspace_id=self.choice([*WORKSPACES, "gone"]),
            )
            | {
                "report_names": self.maybe([self.some(lambda: self.maybe(NAMES))]),
                "report_workspace": self.maybe(workspace_refs, 0.4),
                "model_name": self.maybe(NAMES),
                "model_workspace": self.maybe(workspace_refs, 0.4),
            }
            for request_id in range(150)
        ]
        return self.repeated(rows, "request_id")

    def sessions(self) -> list[dict]:
        rows = [
            {
                "session_id": session_id,
                "model_id": self.maybe(MODELS),
                "started_at": timestamp_at(session_id),
            }
            | {"last_command": self.maybe(NAMES)}
            for session_id in range(20)
        ]
        return self.repeated(rows, "session_id")

    def tenant(self) -> dict[str, list[dict]]:
        """Generate rows for all tables, keyed by table name."""
        item_ids_by_type = {
            "SemanticModel": MODELS[:-1],
            "Report": REPORTS,
            "Lakehouse": LAKEHOUSES[:-1],
        }
        sku_by_capacity_id = {"ca": "C2", "CA": "C4", "cb": "C8", "cc": None}
        return {
            "capacities": [
                {
                    "capacity_id": capacity_id,
                    "capacity_name": self.choice(NAMES),
                    "sku": sku,
                }
                for capacity_id, sku in sku_by_capacity_id.items()
            ],
            "workspaces": [
                workspace(f"w{n}", self.choice(NAMES), capacity_id)
                for n, capacity_id in enumerate(
                    ["Ca", "CB", "ca", "CC", None, "unknown"]
                )
            ],
            "workspace_items": [
                item(
                    item_id,
                    item_type,
                    self.choice(NAMES),
                    self.choice([*WORKSPACES * 2, "gone"]),
                )
                | {"bound_model_id": self.maybe([*MODELS, "gone"])}
                for item_type, item_ids in item_ids_by_type.items()
                for item_id in item_ids
            ],
            "model_tables": [
                {"model_id": model_id, "table_id": n, "table_name": self.choice(TABLES)}
                | {"is_hidden": self.random() < 0.3, "description": self.maybe([""])}
                for model_id in MODELS[:-2]
                for n in range(3)
            ],
            "model_columns": [
                {"model_id": model_id, "column_id": n, "table_id": self.randint(0, 3)}
                | {"explicit_name": self.maybe(OBJECTS), "column_kind": kind}
                for model_id in MODELS
                for n, kind in enumerate(["RowNumber"] + ["Data"] * 11)
            ],
            "model_catalogs": [self.catalog(model_id) for model_id in MODELS[1:]],
            "item_definitions": self.definitions(),
            "service_responses": self.responses(),
            "job_requests": self.requests(),
            "refresh_polls": self.polls(),
            **self.storage(),
            **self.sales(),
            "rebind_requests": self.list_rebinds(),
            "model_sessions": self.sessions(),
        }

    def sparse_tenant(self) -> dict[str, list[dict]]:
        """Generate a downsampled tenant in which most join keys have no match."""
        max_rows_by_table = {"job_requests": 150}
        return {
            table: self.sample(
                rows, min(len(rows) * 4 // 5, max_rows_by_table.get(table, 40))
            )
            for table, rows in self.tenant().items()
        }
