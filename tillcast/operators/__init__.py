"""DataFrame transformations that turn raw exports and weather data into feature rows."""
