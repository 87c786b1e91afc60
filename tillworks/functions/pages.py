"""Column expressions for parsing clickstream page URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a long. ``\z``, unlike ``$``, does not match before a trailing newline.
PRODUCT_PAGE_PATTERN = r"^/product/[0-9]{1,18}(?:[?#]|\z)"


def page_path(uri: Column | str) -> Column:
    """Strip the query string and fragment from a URI."""
    return F.substring_index(F.substring_index(uri, "?", 1), "#", 1)


def site_section(uri: Column | str) -> Column:
    """Return the first path segment of a URI, such as ``/product`` or ``/cart``."""
    return F.substring_index(page_path(uri), "/", 2)


def is_product_page(uri: Column | str) -> Column:
    return F.rlike(uri, F.lit(PRODUCT_PAGE_PATTERN))


def extract_product_id(uri: Column | str) -> Column:
    """Extract the product ID from a product page URI."""
    return F.substring_index(page_path(uri), "/", -1).try_cast("long")
