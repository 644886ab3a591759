"""Members and their sign-up origins, stores and referrals."""
