"""Co-booking recommendations, which score a pair of listings by the number of distinct guests who booked both."""
