"""Schemas of the scraped tables. Monetary values and flags arrive as strings."""

LISTINGS = """
    id bigint, listing_url string, scrape_id bigint, last_scraped date, name string, summary string,
    space string, description string, experiences_offered string, neighborhood_overview string,
    notes string, transit string, thumbnail_url string, medium_url string, picture_url string,
    xl_picture_url string, host_id bigint, host_url string, host_name string, host_since date,
    host_location string, host_about string, host_response_time string, host_response_rate string,
    host_acceptance_rate string, host_is_superhost string, host_thumbnail_url string,
    host_picture_url string, host_neighbourhood string, host_listings_count bigint,
    host_total_listings_count bigint, host_verifications string, host_has_profile_pic string,
    host_identity_verified string, street string, neighbourhood string,
    neighbourhood_cleansed string, neighbourhood_group_cleansed string, city string, state string,
    zipcode string, market string, smart_location string, country_code string, country string,
    latitude double, longitude double, is_location_exact string, property_type string,
    room_type string, accommodates bigint, bathrooms double, bedrooms bigint, beds bigint,
    bed_type string, amenities string, square_feet bigint, price string, weekly_price string,
    monthly_price string, security_deposit string, cleaning_fee string, guests_included bigint,
    extra_people string, minimum_nights bigint, maximum_nights bigint, calendar_updated string,
    has_availability string, availability_30 bigint, availability_60 bigint, availability_90 bigint,
    availability_365 bigint, calendar_last_scraped date, number_of_reviews bigint,
    first_review date, last_review date, review_scores_rating bigint, review_scores_accuracy bigint,
    review_scores_cleanliness bigint, review_scores_checkin bigint,
    review_scores_communication bigint, review_scores_location bigint, review_scores_value bigint,
    requires_license string, license string, jurisdiction_names string, instant_bookable string,
    cancellation_policy string, require_guest_profile_picture string,
    require_guest_phone_verification string, calculated_host_listings_count bigint,
    reviews_per_month double
"""

CALENDAR = "listing_id bigint, date date, available string, price string"

REVIEWS = """
    listing_id bigint, id bigint, date date, reviewer_id bigint, reviewer_name string,
    comments string
"""

PRICE_PROBES = """
    probe_id bigint, asked_at timestamp, price double, neighbourhood string, room_type string,
    occupancy_rate double
"""

LISTING_UPDATES = """
    update_id bigint, listing_id bigint, delisted boolean, name string, host_id bigint,
    neighbourhood string, latitude double, longitude double, room_type string, price string,
    scraped_at timestamp, received_at timestamp
"""

CALENDAR_UPDATES = """
    update_id bigint, listing_id bigint, date date, available string, price string,
    scraped_at timestamp, received_at timestamp
"""

NIGHT_OFFERS = "offer_id bigint, listing_id bigint, date date, lead_days bigint, price string, booked string"

CSV_LINES = "file_id bigint, dataset string, line_no bigint, line_text string"

SCHEMA_BY_TABLE = {
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "reviews": REVIEWS,
    "price_probes": PRICE_PROBES,
    "listing_updates": LISTING_UPDATES,
    "calendar_updates": CALENDAR_UPDATES,
    "night_offers": NIGHT_OFFERS,
    "csv_lines": CSV_LINES,
}

# A listings file is loaded only if its header contains all of these columns.
REQUIRED_LISTING_COLUMNS = (
    "id",
    "name",
    "host_id",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
)


def column_types(table: str) -> dict[str, str]:
    """Return a table's declared types by column name, in schema order."""
    return dict(field.split() for field in SCHEMA_BY_TABLE[table].split(","))
