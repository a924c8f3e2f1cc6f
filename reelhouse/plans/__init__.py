"""The warehouse's jobs as DataFrame plans over a :class:`RentalSource`."""
