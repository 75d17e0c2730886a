"""The parts of a report definition that the jobs read.

Reports, pages and visual containers each have a `config` and a `filters` member. Both are
strings that hold JSON again, so each has a shape of its own and is parsed separately.
"""

REPORT_SCHEMA = """struct<
    publicCustomVisuals: array<string>,
    resourcePackages: array<struct<resourcePackage: struct<
        type: variant, items: array<struct<name: string, path: string>>>>>,
    config: string,
    filters: string,
    sections: array<struct<
        name: string, displayName: string, width: variant, height: variant,
        displayOption: variant, config: string, filters: string,
        visualContainers: array<struct<
            x: variant, y: variant, z: variant, width: variant, height: variant,
            config: string, filters: string>>>>>"""

REPORT_CONFIG_SCHEMA = """struct<bookmarks: array<struct<
    name: string,
    displayName: string,
    explorationState: struct<
        activeSection: string,
        sections: map<string, struct<visualContainers: map<string, struct<
            singleVisual: struct<display: struct<mode: string>>>>>>>>>>"""

_LITERAL_SCHEMA = "struct<expr: struct<Literal: struct<Value: string>>>"

_FILL_SCHEMA = """array<struct<properties: struct<
    color: struct<solid: struct<color: struct<expr: struct<
        Literal: struct<Value: string>, ThemeDataColor: struct<ColorId: variant>>>>>,
    image: struct<image: struct<url: struct<expr: struct<
        ResourcePackageItem: struct<ItemName: string>>>>>>>>"""

PAGE_CONFIG_SCHEMA = f"""struct<
    visibility: variant,
    relationships: array<struct<source: string, target: string, type: variant>>,
    objects: struct<
        displayArea: array<struct<properties: struct<verticalAlignment: {_LITERAL_SCHEMA}>>>,
        background: {_FILL_SCHEMA},
        outspace: {_FILL_SCHEMA}>>"""

# Filters name a field's table directly (Entity); visuals name an alias of it (Source).
_SOURCE_REF_SCHEMA = "struct<SourceRef: struct<Entity: string, Source: string>>"
_PROPERTY_SCHEMA = f"struct<Property: string, Expression: {_SOURCE_REF_SCHEMA}>"
_AGGREGATION_SCHEMA = f"struct<Expression: struct<Column: {_PROPERTY_SCHEMA}>>"
_FIELD_MEMBERS = f"""
    Column: {_PROPERTY_SCHEMA},
    Measure: {_PROPERTY_SCHEMA},
    HierarchyLevel: struct<
        Level: string,
        Expression: struct<Hierarchy: struct<Hierarchy: string, Expression: {_SOURCE_REF_SCHEMA}>>>"""

FILTERS_SCHEMA = f"""array<struct<
    name: string, type: string, isHiddenInViewMode: variant, isLockedInViewMode: variant,
    expression: struct<{_FIELD_MEMBERS}>>>"""

# Views of a visual's config. Each job converts only the one it needs.
VISUAL_IDENTITY_SCHEMA = (
    "struct<name: string, singleVisual: struct<visualType: string>>"
)

_LAYOUT_FIELDS = """
    name: string,
    layouts: array<struct<position: struct<tabOrder: variant>>>,
    singleVisualGroup: struct<isHidden: variant>"""

_APPEARANCE_FIELDS = f"""
    visualType: string,
    display: struct<mode: string>,
    showAllRoles: array<string>,
    vcObjects: struct<
        title: array<struct<properties: struct<text: {_LITERAL_SCHEMA}>>>,
        general: array<struct<properties: struct<altText: {_LITERAL_SCHEMA}>>>>,
    objects: struct<data: array<struct<properties: struct<mode: {_LITERAL_SCHEMA}>>>>"""

VISUAL_APPEARANCE_SCHEMA = f"""struct<
    {_LAYOUT_FIELDS},
    singleVisual: struct<{_APPEARANCE_FIELDS}, prototypeQuery: struct<`Select`: array<struct<>>>>>"""

_PROTOTYPE_QUERY_SCHEMA = f"""struct<
    `From`: array<struct<Name: string, Entity: string>>,
    `Select`: array<struct<
        {_FIELD_MEMBERS},
        Aggregation: {_AGGREGATION_SCHEMA},
        SparklineData: struct<
            Measure: struct<Measure: {_PROPERTY_SCHEMA}, Aggregation: {_AGGREGATION_SCHEMA}>,
            Groupings: array<struct<Column: {_PROPERTY_SCHEMA}>>>>>>"""

VISUAL_FIELDS_SCHEMA = f"""struct<
    name: string,
    singleVisual: struct<projections: struct<>, prototypeQuery: {_PROTOTYPE_QUERY_SCHEMA}>>"""

_QUERY_FIELDS = f"""
    projections: map<string, array<struct<queryRef: string, active: variant>>>,
    prototypeQuery: {_PROTOTYPE_QUERY_SCHEMA}"""

VISUAL_QUERY_SCHEMA = f"struct<name: string, singleVisual: struct<{_QUERY_FIELDS}>>"

VISUAL_SCHEMA = f"struct<{_LAYOUT_FIELDS}, singleVisual: struct<{_APPEARANCE_FIELDS}, {_QUERY_FIELDS}>>"
