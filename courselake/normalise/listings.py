"""Flatten listing pages into courses, training areas, languages and tags.

Each page contains result groups. Only the first document in a group describes its course.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.payloads import (
    array_schema,
    json_text,
    object_schema,
    text_columns,
)
from courselake.functions.text import strip
from courselake.normalise.responses import (
    GROUPS_PATH,
    is_accepted,
    parse_pages,
    payload,
    explode_with_index,
)
from courselake.schemas import (
    AREA,
    AREA_TEXT,
    COURSE_LANGUAGES,
    COURSES,
    INITIATIVE_TAGS,
    LANGUAGE,
    LISTING_PAGES,
    REF,
    ACCESSED_AT,
    TAG,
    TRAINING_AREAS,
    Table,
)
from courselake.sources.catalogue import Catalogue

# Mappings from output column to JSON field name in the listing endpoint's course record.
REF_MEMBER = "Course_Ref_No"
COURSE_MEMBERS = {
    "course_created_date": "Course_Created_Date",
    "course_nearest_start_date": "Course_Start_Date_Nearest",
    "course_funding_method": "Course_Funding",
    "quality_count_respondents": "Course_Quality_NumberOfRespondents",
    "quality_rating_out_of_5": "Course_Quality_Stars_Rating",
    "course_title": "Course_Title",
    "course_duration": "Len_of_Course_Duration_facet",
    "course_fees": "Tol_Cost_of_Trn_Per_Trainee",
    "training_partner_name": "Organisation_Name",
    "training_partner_uen": "UEN",
    "training_partner_course_reference": "EXT_Course_Ref_No",
}
AREA_MEMBERS = {AREA: "Area_of_Training", AREA_TEXT: "Area_of_Training_text"}
LANGUAGES_MEMBER = "Medium_of_Instruction_text"
TAG_MEMBERS = {
    "featured": "Tags_text_FeaturedInitiatives",
    "programme": "Tags_text_SFInitiatives",
}

_GROUP_KEY = ("response_id", "group_index")


def explode_result_groups(
    pages: DataFrame, *leaf_fields: str, **nested_fields: str
) -> DataFrame:
    """Return one row per group in the accepted pages, with the given fields of its first document as ``course``."""
    docs_schema = array_schema(object_schema(REF_MEMBER, *leaf_fields, **nested_fields))
    groups = payload(
        GROUPS_PATH,
        array_schema(
            object_schema("groupValue", doclist=object_schema(docs=docs_schema))
        ),
    )
    results = pages.filter(is_accepted()).select(
        "response_id", ACCESSED_AT, groups.alias("groups")
    )
    results = explode_with_index(results, "groups", "group_index", "result").withColumn(
        "course", F.get("result.doclist.docs", 0)
    )
    course_uuid = json_text("result.groupValue")
    course_ref = json_text(f"course.{REF_MEMBER}")
    return results.select(
        *_GROUP_KEY,
        course_uuid.alias("course_uuid"),
        course_ref.alias(REF),
        "course",
        ACCESSED_AT,
    )


def flatten_courses(pages: DataFrame) -> DataFrame:
    """Return one row per result group. A group without a document produces empty strings."""
    groups = explode_result_groups(pages, *COURSE_MEMBERS.values())
    return groups.select(
        *_GROUP_KEY,
        "course_uuid",
        REF,
        *text_columns("course", COURSE_MEMBERS),
        ACCESSED_AT,
    )


def zip_shortest(left_col: str, right_col: str) -> Column:
    """Zip two array columns, truncating to the shorter one. Returns NULL if either is NULL."""
    return F.slice(
        F.arrays_zip(left_col, right_col),
        1,
        F.least(F.array_size(left_col), F.array_size(right_col)),
    )


def extract_area_pairs(pages: DataFrame) -> DataFrame:
    """Return one row per result group, with its parallel arrays of area IDs and names zipped into ``areas``."""
    fields = AREA_MEMBERS.values()
    groups = explode_result_groups(pages, **dict.fromkeys(fields, array_schema()))
    return groups.select(*_GROUP_KEY, REF, ACCESSED_AT, "course.*").select(
        *_GROUP_KEY, REF, zip_shortest(*fields).alias("areas"), ACCESSED_AT
    )


def flatten_areas(pages: DataFrame) -> DataFrame:
    """Return one row per (area ID, area name) pair."""
    areas = explode_with_index(extract_area_pairs(pages), "areas", "area_index", "area")
    return areas.select(
        *_GROUP_KEY, "area_index", REF, *text_columns("area", AREA_MEMBERS), ACCESSED_AT
    )


def flatten_languages(pages: DataFrame) -> DataFrame:
    """Return one row per language, with whitespace stripped. Blank, null and duplicate values are kept."""
    groups = explode_result_groups(pages, **{LANGUAGES_MEMBER: array_schema()})
    language_arrays = groups.select(
        *_GROUP_KEY, REF, ACCESSED_AT, f"course.{LANGUAGES_MEMBER}"
    )
    return explode_with_index(
        language_arrays, LANGUAGES_MEMBER, "language_index", "language"
    ).select(
        *_GROUP_KEY,
        "language_index",
        REF,
        strip(json_text("language")).alias(LANGUAGE),
        ACCESSED_AT,
    )


def flatten_tags(
    pages: DataFrame, sources: Sequence[str] = tuple(TAG_MEMBERS)
) -> DataFrame:
    """Return one row per element of the tag arrays, with the unmodified tag and its ``tag_source``."""
    groups = explode_result_groups(
        pages, **{TAG_MEMBERS[source]: array_schema() for source in sources}
    )
    tag_structs = [
        F.struct(
            F.lit(source).alias("tag_source"),
            F.col("course")[TAG_MEMBERS[source]].alias("tags"),
        )
        for source in sources
    ]
    tag_arrays = groups.select(
        *_GROUP_KEY, REF, ACCESSED_AT, F.inline(F.array(*tag_structs))
    )
    return explode_with_index(tag_arrays, "tags", "tag_index", "tag").select(
        *_GROUP_KEY,
        "tag_source",
        "tag_index",
        REF,
        json_text("tag").alias(TAG),
        ACCESSED_AT,
    )


def listing_tables(pages: DataFrame) -> dict[Table, DataFrame]:
    """Build the rows to add to each listing table from parsed pages."""
    flatteners = {
        COURSES: flatten_courses,
        TRAINING_AREAS: flatten_areas,
        COURSE_LANGUAGES: flatten_languages,
        INITIATIVE_TAGS: flatten_tags,
    }
    return {
        table: flatten(pages).select(*table.columns)
        for table, flatten in flatteners.items()
    }


def read_landed_pages(catalogue: Catalogue) -> DataFrame:
    """Read and parse the deduplicated listing pages from the landing zone."""
    return parse_pages(catalogue.responses(LISTING_PAGES))


def listing_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw course row per result group from the landed pages.

    Rows are keyed by ``response_id`` and ``group_index``. No trimming, type conversion or deduplication
    is applied, so a course that was listed twice appears twice.
    """
    return flatten_courses(read_landed_pages(Catalogue(spark, data_dir)))


def listing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each course's training areas from the landed pages.

    Returns one row per (ID, name) pair. If the two arrays differ in length, the extra elements are dropped.
    """
    return flatten_areas(read_landed_pages(Catalogue(spark, data_dir)))


def listing_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each course's languages of instruction from the landed pages.

    Returns one row per array element. A scalar string in place of the array produces no rows.
    """
    return flatten_languages(read_landed_pages(Catalogue(spark, data_dir)))


def listing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each course's featured and programme tags from the landed pages.

    Returns one row per element of either array, so a tag present in both appears twice.
    """
    return flatten_tags(read_landed_pages(Catalogue(spark, data_dir)))
