SELECT listing_id, id, date, reviewer_id, reviewer_name, comments FROM reviews
