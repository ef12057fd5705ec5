-- Ready-made profiles flattened for staging, values unchanged.
SELECT user_id AS profile_key, name, email, phone,
  custom_attributes.guest_id AS guest_id, custom_attributes.purchase_times AS purchase_times
FROM prebuilt_profile
