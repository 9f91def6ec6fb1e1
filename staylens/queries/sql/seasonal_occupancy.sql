SELECT listing_id, summer_occupancy, winter_occupancy FROM listing_occupancy
